"""End-to-end jobs: each reads the raw tables from a folder and returns the
result DataFrame of one analysis, with its side outputs written where stated."""
