"""Typed tables that grow with their CSV files.  All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from airlayer.streaming.archive import LINES_SCHEMA, lines_stream
from airlayer.streaming.store import LayerStore
from airlayer.streaming.typed import TypedTable, refresh_typed_table

FILES = {
    "a.csv": ["key,count,count,,level", " 7 ,1,x,y,NA", "+8,2", "", "9, ,,,"],
    "b.csv": ["level,key,seen", "3,10,2024-05-01 10:00:00", "99999999999999999999,11,"],
    "c.csv": ["key,seen,Key,file_path,flag", "007x,2024-02-30 10:00:00,1.5,here,", '"a, ""b""",,2e0,,'],
    "d.csv": ["key,count", "z,-3"],
}


def test_columns_are_added_and_widened(spark, tmp_path):
    store, arrivals = LayerStore(str(tmp_path / "layers")), str(tmp_path / "arrivals")
    table = TypedTable(store, "files", ("Made-up files", "bronze"))

    def land(day: int, *names: str) -> dict:
        rows = [(n, i, line, dt.datetime(2024, 1, day)) for n in names for i, line in enumerate(FILES[n])]
        if rows:
            spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        refresh_typed_table(spark, lines_stream(spark, arrivals), table)
        return dict(spark.table(store.named("files")).drop("file_path", "line_no", "landed_at", "batch_id").dtypes)

    def column(name: str) -> list:
        return [r[0] for r in spark.table(store.named("files")).orderBy("file_path", "line_no").select(f"`{name}`").collect()]

    assert land(1, "a.csv") == {"key": "bigint", "count": "bigint", "level": "string"}
    assert column("key") == [7, 8, 9] and column("count") == [1, 2, None]
    # A column that had no values takes a type, and a new one is null in earlier rows.
    assert land(2, "b.csv") == {"key": "bigint", "count": "bigint", "level": "double", "seen": "timestamp"}
    assert column("level") == [None] * 3 + [3.0, 1e20] and column("seen")[:4] == [None] * 3 + [dt.datetime(2024, 5, 1, 10)]
    types = land(3, "c.csv")
    assert types.pop("count") == "bigint" and types.pop("seen") == types.pop("flag") == "string"
    # Names that differ in case only are told apart.
    assert sorted(t for c, t in types.items() if c.startswith(("key", "Key"))) == ["double", "string"]
    key = next(c for c in types if c.startswith("key"))
    assert column(key) == [" 7 ", "+8", "9", "10", "11", "007x", 'a, "b"']
    before = {f for f in spark.table(store.named("files")).inputFiles()}
    assert land(4) == land(4, "d.csv") and column(key)[-1] == "z"
    assert before < set(spark.table(store.named("files")).inputFiles())

    found = {r["column_name"]: tuple(r)[1:] for r in table.columns(spark).collect()}
    assert found["key"] == ("string", 8, "a.csv", "bigint") and found["level"] == ("double", 2, "b.csv", "double")
    assert found["flag"] == ("string", 0, None, None) and found["file_path"] == ("string", 1, "c.csv", "string")
