"""End-to-end jobs: read the tables in a data folder, run operators, save results."""
