"""Structured Streaming versions of the tables, for incremental processing of new data.

No query uses a watermark: submissions arrive up to two months late, reports can cover any year, and
none may be dropped. State is therefore never evicted and holds only keys, running totals and the
current minimum or maximum per key.
"""
