import math
from collections import Counter


def norm(value, places=6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if type(value).__name__ == "date":
        return value.isoformat()
    return value


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql_result):
    cols = [d[0] for d in sql_result.description]
    assert df.columns == cols
    got, want = bag(df.collect()), bag(sql_result.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
