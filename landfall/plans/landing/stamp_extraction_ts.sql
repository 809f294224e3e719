SELECT *, TIMESTAMPTZ '2024-01-02 10:00:00+00' AS _extraction_ts FROM supplier
