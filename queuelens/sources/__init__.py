"""Readers and writers.

* ``responses``: landed API responses (Parquet or JSON Lines envelopes), body
  decoding and fetch outcome.
* ``snapshot_files``: the legacy folder of one-file JSON snapshots, read whole
  (``binaryFile``) so that broken files can be rejected with a reason.
* ``archive``: the nested snapshot archive, partitioned by UTC date, with
  keyed, idempotent appends.
* ``report_csv``: per-queue report CSV folders, and legacy report files read
  as numbered lines.
* ``tables``: versioned-partition tables for results maintained over time.
"""
