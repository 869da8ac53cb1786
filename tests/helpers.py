import pyarrow.parquet as pq

from tests.plain_model import normalise


def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_same_rows(df, expected, columns=None):
    got = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), (len(g), len(e))
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, diffs[:5]
