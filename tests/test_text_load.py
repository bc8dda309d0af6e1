"""Typed loads from text. The faulty cells are made up for the test."""

from pyspark.sql import functions as F

from marketlens.plans import text_load

REVIEWS = "review_id string, order_id string, review_score int, review_comment_message string, review_creation_date timestamp_ntz"
TEXT = '''row_number,review_id,order_id,review_score,review_comment_message,review_creation_date
1,"r1","o1","5","Good, ""very"" good\r\nindeed ","2023-01-02 00:00:00"
2,"r2","o2","4.5","","2023-01-02 00:00:00"
3,"r3","","3","","soon"
4,"r4","o4","1","","",
5,"{long}","o5","","","2023-01-03 00:00:00"
'''


def test_rows_are_stored_or_set_aside(spark, tmp_path):
    (tmp_path / "in" / "order_reviews").mkdir(parents=True)
    text = TEXT.replace('"",\n', '""\n').replace("{long}", "x" * 33)
    (tmp_path / "in" / "order_reviews" / "part.csv").write_bytes(text.encode())
    schema = spark.createDataFrame([], REVIEWS).schema
    cells = text_load.load_text_tables(spark, str(tmp_path / "in"), {"order_reviews": schema}, str(tmp_path / "out"))
    assert {tuple(r)[1:] for r in cells.collect()} == {
        (2, "review_score", "4.5", "type"),
        (3, "order_id", None, "missing"),
        (3, "review_creation_date", "soon", "type"),
        (5, "review_id", "x" * 33, "too_long"),
        (5, "review_score", None, "missing"),
    }
    (release,) = (tmp_path / "out").iterdir()
    stored = spark.read.parquet(f"{release}/stored/order_reviews").orderBy("row_number").collect()
    assert [r.row_number for r in stored] == [1, 4]
    assert stored[0].review_comment_message == 'Good, "very" good\r\nindeed ' and stored[1].review_creation_date is None
    aside = spark.read.parquet(f"{release}/set_aside/order_reviews")
    assert {r.row_number: r.review_score for r in aside.collect()} == {2: "4.5", 3: "3", 5: None}


def test_nothing_is_rounded_to_fit(spark):
    df = spark.createDataFrame([("1.25",), ("1.255",), ("1,25",), ("1e2",), ("1.5d",), ("7",)], "t string")
    kinds = ("decimal(10,2)", "double", "int")
    schema = spark.createDataFrame([], ", ".join(f"c{i} {k}" for i, k in enumerate(kinds))).schema
    rows = df.select(*[text_load.parse(F.col("t"), f.dataType).cast("double") for f in schema]).collect()
    assert [tuple(r) for r in rows] == [
        (1.25, 1.25, None), (None, 1.255, None), (None, None, None), (100.0, 100.0, None), (None, None, None), (7.0, 7.0, 7.0),
    ]
