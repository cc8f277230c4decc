"""Small reading tables built in tests."""

import datetime as dt

SCHEMA = "seq long, id string, ts long, vc int, arrival timestamp, gateway string"
EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def readings(spark, rows, key="s1"):
    """Rows are vc values, (ts, vc) or (id, ts, vc); seq follows list order, arrival is ts ms."""
    out = []
    for i, r in enumerate(rows):
        if not isinstance(r, tuple):
            r = (key, i + 1, r)
        elif len(r) == 2:
            r = (key,) + r
        ident, ts, vc = r
        out.append((i + 1, ident, ts, vc, EPOCH + dt.timedelta(milliseconds=ts), "g1"))
    return spark.createDataFrame(out, SCHEMA)
