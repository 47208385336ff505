import datetime as dt

import pyarrow.parquet as pq


def rows_of(data_dir, name):
    """Table rows as dicts, read without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def collected(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def as_sorted(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
