"""CSV reading by column name with awkward text, missing columns and values of the wrong type."""

from decimal import Decimal

from pyspark.sql import types as T

from marketlens.streaming.csv_drops import read_csv


def test_columns_match_by_name_and_text_survives(spark, tmp_path):
    declared = T.StructType().add("id", T.IntegerType()).add("note", "string").add("value", T.DecimalType(10, 2))
    files = {  # made-up files
        "batch_date=2024-01-01/a.csv": 'extra,value,note,id\nx,1.50,"say ""hi"", then\r\nleave ",1\nx,,,2\n',
        "batch_date=2024-01-02/b.csv": "id,value\n3,n/a\nnone,2\n",
    }
    paths = {}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(text.encode())
        paths[f"file://{tmp_path}/{name}"] = text.split("\n")[0]
    rows = read_csv(spark, paths, declared).orderBy("batch_date", "_pos_row").collect()
    assert [(r.id, r.note, r.value, r._missing, r._bad) for r in rows] == [
        (1, 'say "hi", then\r\nleave ', Decimal("1.50"), None, 0),
        (2, None, None, None, 0),
        (3, None, None, "note", 1),
        (None, None, Decimal("2.00"), "note", 1),
    ]
    assert [str(r.batch_date) for r in rows] == ["2024-01-01"] * 2 + ["2024-01-02"] * 2
