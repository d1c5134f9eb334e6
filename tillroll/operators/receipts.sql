-- Receipt headers with the sale date parsed from either accepted pattern.
SELECT Reference AS receipt_ref,
       Sequence AS sequence_num,
       coalesce(try_strptime(Date, '%Y/%m/%d'), try_strptime(Date, '%Y-%m-%d'))::DATE AS receipt_date,
       GST AS gst,
       Terminal AS terminal_num,
       Total AS receipt_total
FROM receipt_docs
