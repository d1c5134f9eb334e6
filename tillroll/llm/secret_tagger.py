"""Secrets in texts, found by fixed patterns and a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.text import slices

KINDS = ("assign", "access", "hex", "tagged")
MASK = "<secret>"
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")  # each match of the pattern holds one
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Words that speak of secrets, and parts that each of them holds.
_HINT = re.compile(r"""(?<![^\W\d_])(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|bearer
                       |auth(?:orization)?|(?:api|access|private|secret|auth)[ _-]?key)s?(?![^\W\d_])""",
                   re.IGNORECASE | re.VERBOSE)
_HINT_PARTS = ("pass", "pwd", "secret", "token", "credential", "bearer", "auth", "key")
_REACH = 80  # characters after a hint in which a word is near it
_WORD = re.compile(r"""[^\W_](?:[^\s"'`<>(){}\[\],;:=|]*[^\s"'`<>(){}\[\],;:=|.!?])?""")
# Elsewhere what looks like a key is one token: 12 characters or more, a digit among them.
_KEYLIKE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{12,}")
_SWITCH = re.compile(r"[0-9][A-Za-z]|[a-z][A-Z0-9]|[A-Z][0-9]")
_JOINED = re.compile(r"[^\W\d_]+(?:[-_.][^\W\d_]+){2,}")
_LINKS = {"is", "was", "are", "be", "es", "est", "ist", "to"}
PIECE = 32  # tokens of a chain that are learned from at a time
PLAIN_PIECE = 4  # the same for words that neither stand near a hint nor look like a key

OUT, BEGIN, INSIDE = range(3)
FEATURES = ("always", "names secrets", "next to a hint", "second after a hint", "third or fourth after a hint",
            "assigned", "after is", "quoted", "letters and digits", "no letters", "letters only", "8 or longer",
            "16 or longer", "24 or longer", "both cases inside", "often switches", "joined words", "dotted",
            "address", "file with code", "hinted mix", "hinted and told", "hinted, told and joined",
            "hinted, told and plain")
KEYLIKE = [FEATURES.index("8 or longer"), FEATURES.index("letters and digits")]
HINTED = [i for i, name in enumerate(FEATURES) if "hint" in name]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every match of the fixed patterns, in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _near_hints(text: str) -> list[tuple[int, int, int]]:
    """Start and end of every word near a hint, and how many words ago that was (0: in the hint itself)."""
    lower = text.lower()
    hints = [m.span() for m in _HINT.finditer(text)] if any(part in lower for part in _HINT_PARTS) else []
    found: list[tuple[int, int, int]] = []
    for i, (start, end) in enumerate(hints):
        until = min(end + _REACH, hints[i + 1][0] if i + 1 < len(hints) else len(text))
        ago = 0
        for word in _WORD.finditer(text, start):
            if word.start() >= until:
                break
            ago += word.start() >= end
            if not found or word.start() >= found[-1][1]:
                found.append((*word.span(), ago))
    return found


def _word_shape(word: str) -> int:
    """What a word shows by itself, one bit for each of ``_WORD_BITS``."""
    letters, digits, rest = any(map(str.isalpha, word)), any(map(str.isdigit, word)), word[1:]
    shown = (letters and digits, not letters, word.isalpha(), len(word) >= 8, len(word) >= 16, len(word) >= 24,
             rest.lower() != rest != rest.upper(), len(_SWITCH.findall(word)) * 5 >= len(word),
             _JOINED.fullmatch(word) is not None, "." in word, "@" in word or "://" in word, word.lower() in _LINKS)
    return sum(bit << i for i, bit in enumerate(shown))


def _gap_shape(gap: str) -> int:
    """Whether what stands before a word assigns it, quotes it or is part of an address, one bit each."""
    return (gap.rstrip("\"'` ").endswith(("=", ":")) | gap.endswith(('"', "'", "`")) << 1 | gap.endswith("/") << 2)


_WORD_BITS, _GAP_BITS = 12, 3
_known_word, _known_gap = lru_cache(1 << 16)(_word_shape), lru_cache(1 << 12)(_gap_shape)


@lru_cache(1)
def _characters() -> np.ndarray:
    """For every character: 1 breaks words, 2 begins them, 4 is a letter, 8 a small letter, 16 can't end a word."""
    all_ = list(map(chr, range(0x110000)))
    what = lambda test: np.fromiter(map(test, all_), bool, len(all_)).astype(np.uint8)
    breaks, letter = what(str.isspace), what(str.isalpha)
    breaks[list(b"\"'`<>(){}[],;:=|")] = 1
    kinds = breaks | what(str.isalnum) << 1 | letter << 2 | (letter & what(str.islower)) << 3
    kinds[list(b".!?")] |= 16
    return kinds


def _words(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all that ``_WORD`` matches, given the kind of each character."""
    inside = kinds & 1 == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begins, solid = np.flatnonzero(inside & (kinds & 2 > 0)), np.flatnonzero(inside & (kinds & 16 == 0))
    first = np.searchsorted(begins, edges)
    full = first[::2] < first[1::2]
    return begins[first[::2][full]], solid[np.searchsorted(solid, edges[1::2][full]) - 1] + 1


def tokens_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a text, their features (one row each) and the chain that each belongs to.

    Tokens are start, end and how many words ago a hint was (-1: none is near).  What looks like a key is
    one token, all else is cut into words.  A chain ends at a gap and before a hint.
    """
    marked = _near_hints(text)
    marked += [match for match, near in _overlapping([(*m.span(), -1) for m in _KEYLIKE.finditer(text)], marked.copy())
               if near is None]
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _characters()[letters]
    for a, b, _ in marked:
        kinds[a:b] = 1
    start, end = _words(kinds)
    places = np.concatenate([np.stack([start, end, np.full(len(start), -1)], axis=1),
                             np.array(marked, np.int64).reshape(-1, 3)])
    places = places[np.argsort(places[:, 0])]
    if not len(places):
        return places, np.zeros((0, len(FEATURES)), bool), np.zeros(0, int)
    start, end, ago = places.T.copy()
    last, size = np.concatenate([[0], end[:-1]]), end - start
    # Most words are small letters after one space, the first perhaps a capital, and show only their length.
    small = np.concatenate([[0], np.cumsum(kinds >> 3 & 1)])
    usual = (kinds[start] & 4 > 0) & (small[end] - small[start + 1] == size - 1) & (size > max(map(len, _LINKS)))
    word, gap = (1 << 2) + ((size >= 8) << 3) + ((size >= 16) << 4) + ((size >= 24) << 5), np.zeros(len(places), int)
    other = np.flatnonzero(~usual)
    word[other] = [_known_word(text[a:b]) if b - a <= 32 else _word_shape(text[a:b])
                   for a, b in zip(start[other].tolist(), end[other].tolist())]
    other = np.flatnonzero((start - last != 1) | (letters[start - 1] != 32))
    gap[other] = [_known_gap(text[a:b]) for a, b in zip(
        np.maximum(last, start - 8)[other].tolist(), start[other].tolist())]
    mixed, bare, plain, *sizes, cases, switches, joined, dotted, address, link = (
        word >> i & 1 > 0 for i in range(_WORD_BITS))
    told, quoted, path = (gap >> i & 1 > 0 for i in range(_GAP_BITS))
    near = start - last <= 12
    after = np.concatenate([[False], link[:-1]]) & near & ~told
    mailed = (end < len(text)) & (letters[np.minimum(end, len(text) - 1)] == ord("@"))
    code = text.count("=") + text.count(";") + text.count("{") > len(text) / 200
    hinted, given = (ago > 0) & (ago <= 4), told | after
    rows = np.empty((len(FEATURES), len(places)), bool)
    for row, shown in zip(rows, (
            True, ago == 0, ago == 1, ago == 2, (ago == 3) | (ago == 4), told, after, quoted, mixed, bare, plain, *sizes,
            cases, switches, joined, dotted, address | path | mailed, code, hinted & mixed, hinted & given,
            hinted & told & joined, hinted & given & plain), strict=True):
        row[:] = shown
    rows = rows.T
    return places, rows, np.cumsum(~near | (ago == 0) & (np.concatenate([[-1], ago[:-1]]) != 0))


def _overlapping(places: list[tuple], spans: list[tuple]) -> Iterator[tuple[tuple, tuple | None]]:
    """Each place with the first span that overlaps it, if any; both begin with start and end, in order."""
    at = 0
    for place in places:
        while at < len(spans) and spans[at][1] <= place[0]:
            at += 1
        yield place, spans[at] if at < len(spans) and spans[at][0] < place[1] else None


def _tags(places: np.ndarray, rows: np.ndarray, secrets: list[tuple[int, int]]) -> np.ndarray:
    """Tags of tokens, given where secrets are; what names a secret and numbers alone are outside."""
    tags, inside = np.full(len(places), OUT), None
    never = rows[:, FEATURES.index("names secrets")] | rows[:, FEATURES.index("no letters")]
    for i, (_, own) in enumerate(_overlapping(places.tolist(), secrets) if secrets else ()):
        if own is not None and not never[i]:
            tags[i] = INSIDE if own == inside else BEGIN
            inside = own
    return tags


def wordings(secret: str, words: list[str], draw: np.random.Generator) -> list[tuple[str, str | None]]:
    """Other ways to tell a known secret, each with what is secret in it, and ways to speak of secrets
    without telling one.

    Texts give secrets mostly in the form that the fixed patterns find; these teach the rest.
    """
    pick = lambda *ways: ways[draw.integers(len(ways))]
    hint = lambda: pick("password", "Password", "passphrase", "passcode", "secret", "token", "API key", "access key", "PWD")
    a, b, c, d = (str(word) for word in draw.choice(words, 4))
    short = secret[:draw.integers(6, 12)]
    short = short if not short.isalpha() and not short.isdigit() else f"{a.lower()}{draw.integers(1, 999)}"
    phrase, number = "-".join((a, b, c, d)).lower(), draw.integers(10, 99999)
    return [
        (f"{a} {hint()} {pick('is', 'was')} {short} {b}", short), (f"{a} {hint()}{pick(': ', '=', ' = ')}{short}", short),
        (f"{pick('Authorization: Bearer', 'bearer', 'Bearer')} {secret}", secret),
        (f"{a} {hint()}{pick(': ', ' = ')}{phrase} {b}", phrase), (f"{hint()} {short} {a} {b}", short),
        (f"{a} {hint()} {pick('is', 'was')} {b} {c} {d}", None), (f"{hint()}{pick(': ', ' = ')}{b} {c} {d}", None),
        (f"{a} {hint()} {b} {number} {c} {d}", None), (f"{a} {hint()} {b}-{c} {d} {a}", None),
        (f"{a} {hint()} {number} {b} {c}", None), (f"{pick('bearer', 'Authorization')} {a} {b} {c}", None)]


class Tagger:
    """Weights of the field: one row a feature, and one for each pair of neighbouring tags."""

    def __init__(self, emit: np.ndarray | None = None, move: np.ndarray | None = None):
        self.emit = np.zeros((len(FEATURES), 3)) if emit is None else emit
        self.move = np.zeros((3, 3)) if move is None else move
        self.move[OUT, INSIDE] = -1e4  # a secret begins before it goes on

    def decode(self, rows: np.ndarray) -> list[int]:
        """Likeliest tags of one chain (Viterbi); tokens before and after it are outside."""
        score, back = self.move[OUT] + rows[0] @ self.emit, []
        for emitted in rows[1:] @ self.emit:
            ways = score[:, None] + self.move
            back.append(ways.argmax(0))
            score = ways.max(0) + emitted
        tags = [int((score + self.move[:, OUT]).argmax())]
        for best in reversed(back):
            tags.append(int(best[tags[-1]]))
        return tags[::-1]

    def tag(self, rows: np.ndarray, chains: np.ndarray) -> np.ndarray:
        """Likeliest tags of all tokens of a text, each chain for itself.

        A run of tokens is a secret only if that scores more than leaving all of them outside.  Where
        no run around a token can, by the best moves there are, it is outside; the rest is decoded.
        """
        emitted, out = rows @ self.emit, self.move[OUT, OUT]
        inner = self.move[BEGIN:, BEGIN:].max() - out
        edges = self.move[OUT, BEGIN] + self.move[BEGIN:, OUT].max() - 2 * out - inner
        gains = np.concatenate([[0], np.cumsum(emitted[:, BEGIN:].max(1) - emitted[:, OUT] + inner)])
        most = np.maximum.accumulate(gains[:0:-1])[::-1] - np.minimum.accumulate(gains[:-1])
        open_ = np.flatnonzero(most + edges > -1e-6)
        tags = np.full(len(rows), OUT)
        cuts = np.flatnonzero((np.diff(open_) > 1) | (np.diff(chains[open_]) > 0)) + 1
        for part in np.split(open_, cuts) if len(open_) else ():
            tags[part] = self.decode(rows[part])
        return tags

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Base spans of a text and the tagged ones that overlap none of them, in order."""
        base = base_spans(text)
        if not self.emit.any():
            return base
        places, rows, chains = tokens_of(text)
        tags = self.tag(rows, chains)
        tagged: list[tuple[int, int, int]] = []
        for i in np.flatnonzero(tags).tolist():
            start, end, _ = places[i].tolist()
            tagged.append((start if tags[i] == BEGIN else tagged.pop()[0], end, 3))
        free = [(start, 3, end) for (start, end, _), own in _overlapping(
            tagged, [(start, end) for start, _, end in base]) if own is None]
        return sorted(base + free)

    def fit(self, chains: list[tuple[np.ndarray, np.ndarray]], steps: int = 300, rate: float = 0.2) -> Tagger:
        """Maximise the likelihood of tagged chains by gradient steps (Adam), all chains at once.

        Chains with equal features and tags are worked on once and weighted by their number.
        """
        alike = Counter((rows.astype(np.float32).tobytes(), tuple(tags)) for rows, tags in chains)
        chains = [(np.frombuffer(rows, np.float32).reshape(len(tags), -1), np.array(tags)) for rows, tags in alike]
        times = np.array(list(alike.values()), float) / alike.total()
        longest = max(len(tags) for _, tags in chains)
        x = np.zeros((len(chains), longest, len(FEATURES)))
        tags, there = np.zeros((len(chains), longest), int), np.zeros((len(chains), longest), bool)
        for i, (rows, own) in enumerate(chains):
            x[i, :len(own)], tags[i, :len(own)], there[i, :len(own)] = rows, own, True
        weights = np.concatenate([self.emit, self.move])
        first, second = np.zeros_like(weights), np.zeros_like(weights)
        eye = np.eye(3)
        for step in range(1, steps + 1):
            emit, move = weights[:-3], weights[-3:]
            emitted = np.where(there[..., None], x @ emit, [0, -1e4, -1e4])  # padding is outside
            ahead, behind = np.zeros_like(emitted), np.zeros_like(emitted)
            ahead[:, 0] = move[OUT] + emitted[:, 0]
            behind[:, -1] = move[:, OUT]
            for i in range(1, longest):
                ahead[:, i] = np.logaddexp.reduce(ahead[:, i - 1, :, None] + move, axis=1) + emitted[:, i]
                behind[:, -i - 1] = np.logaddexp.reduce(move + (emitted[:, -i] + behind[:, -i])[:, None], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1] + move[:, OUT], axis=1)
            chance = np.exp(ahead + behind - total[:, None, None])
            off = np.where(there[..., None], eye[tags] - chance, 0) * times[:, None, None]
            change = np.concatenate([np.einsum("nlf,nlt->ft", x, off), np.zeros((3, 3))])
            for i in range(1, longest):
                pair = np.exp(ahead[:, i - 1, :, None] + move + (emitted[:, i] + behind[:, i])[:, None]
                              - total[:, None, None])
                off = eye[tags[:, i - 1], :, None] * eye[tags[:, i], None] - pair
                change[-3:] += np.einsum("n,nab->ab", times * there[:, i], off)
            change = change - 1e-3 * weights
            first, second = 0.9 * first + 0.1 * change, 0.99 * second + 0.01 * change**2
            weights = weights + rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            weights[-3 + OUT, INSIDE] = -1e4
        return Tagger(weights[:-3], weights[-3:])


def learn_tagger(docs: DataFrame, sample_rows: int = 50_000, sample_chains: int = 10_000) -> Tagger:
    """Fit a :class:`Tagger` on token chains of about ``sample_rows`` documents chosen by hash.

    Tokens inside matches of the fixed patterns are taken as secrets, all others
    as not.  Each text with such a match also gives chains in :func:`wordings` of
    its own words.  Chains are learned a second time without their hints: as secrets
    if long and mixed enough to be known by shape, else as ordinary words.  At most
    ``sample_chains`` chains are used (long ones in pieces of ``PIECE`` tokens);
    without any secret, the tagger adds nothing.  Repeated rows count once.
    Words that neither stand near a hint nor look like a key are the most by far,
    so only one text in four gives a piece of them.
    """
    share = sample_rows / max(docs.count(), 1)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 20)) < share * (1 << 20))

    def chains_of(text: str, secrets: list[tuple[int, int]]) -> Iterator[dict]:
        places, rows, chains = tokens_of(text)
        tags = _tags(places, rows, secrets)
        ordinary = (places[:, 2] < 0) & (tags == OUT) & ~rows[:, KEYLIKE].all(1)
        cuts = np.flatnonzero((np.diff(chains) > 0) | (np.diff(ordinary) != 0)) + 1
        plain = []
        for first, end in pairwise([0, *cuts.tolist(), len(places)] if len(places) else []):
            size = PLAIN_PIECE if ordinary[first] else PIECE
            for at in range(first, end, size):
                piece = slice(at, min(at + size, end))
                found = {"draw": xxh64_intdigest(text[places[piece][0][0]:places[piece][-1][1]]) >> 1,
                         "rows": rows[piece].astype(np.float32).tobytes(), "tags": tags[piece].tolist()}
                if ordinary[first]:
                    plain.append(found)
                else:
                    yield found
        if plain and xxh64_intdigest(text) % 4 == 0:
            yield min(plain, key=lambda found: found["draw"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text in filter(None, batch.column("text").to_pylist()):
                base = base_spans(text)
                out += chains_of(text, [(start, end) for start, _, end in base])
                words = [word for word in text.split() if word.isalpha() and len(word) > 2] if base else []
                if words:
                    draw = np.random.default_rng(xxh64_intdigest(text))
                    start, kind, end = base[0]
                    secret = _ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
                    for told, own in wordings(secret, words, draw):
                        at = told.rfind(own) if own else 0
                        out += chains_of(told, [(at, at + len(own))] if own else [])
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("draw", pa.int64()), ("rows", pa.binary()), ("tags", pa.list_(pa.int32()))]))

    found = chosen.select(F.col("text").cast("string")) \
        .mapInArrow(collect, "draw bigint, rows binary, tags array<int>").distinct() \
        .orderBy("draw", "rows").limit(sample_chains).collect()
    chains = [(np.frombuffer(row["rows"], np.float32).reshape(-1, len(FEATURES)), np.array(row["tags"]))
              for row in found]
    if not any(tags.any() for _, tags in chains):
        return Tagger()
    shown, known = ~np.isin(np.arange(len(FEATURES)), HINTED), [FEATURES.index("16 or longer"), FEATURES.index("letters and digits")]
    plain = [(rows * shown, tags * rows[np.ix_(tags > 0, known)].all().astype(int)) for rows, tags in chains if tags.any()]
    return Tagger().fit(chains + plain)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the number of matches of each fixed pattern
    (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` (digest of their
    list) and ``spans``: all spans as kind:start:end in code points, end
    exclusive, joined by commas.  Null and empty texts have none; repeated rows
    are kept, other columns left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [tagger.spans(text or "") for text in batch.column("text").to_pylist()]
            counts = [[sum(kind == k for _, kind, _ in spans) for spans in found] for k in range(3)]
            base = [sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(base, pa.string()),
                 pa.array(map(_listed, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span, overlapping ones together, replaced by ``MASK``."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:]


def without_secrets(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """All rows and columns of ``docs`` with the secrets in ``text`` masked."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [text and mask(text, tagger.spans(text)) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
