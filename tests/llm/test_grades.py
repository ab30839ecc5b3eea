import random

from pyspark.sql import functions as F

from spreadlens.llm import grades

# Rated texts here are made up: their words tell the grade.


def test_held_out_grades(spark):
    rng = random.Random(1)
    marks = {0: "awful", 1: "plain", 2: "fine"}
    text = lambda g: " ".join([f"w{rng.randrange(300)}" for _ in range(40)] + [f"{marks[g]}{rng.randrange(5)}" for _ in range(3)])
    rows = [(i, text(i % 3), i % 3, "x") for i in range(900)] + [(900, None, 1, "x"), (901, "", None, "x"), (902, "w " * 90_000, 2, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int, slots string")
    model = grades.fit_grades(df.where("doc_id < 600 or doc_id >= 900"), 3)
    assert model.thresholds[0] < model.thresholds[1]
    got = {r["doc_id"]: r for r in grades.grade_documents(df, model).collect()}
    assert len(got) == 903
    held_out = [(got[i], i % 3) for i in range(600, 900)]
    assert sum(round(r["expected_grade"]) == g for r, g in held_out) > 270
    assert sum(r["kept"] == (g == 2) for r, g in held_out) > 285


def test_draw_is_bounded_and_repeatable(spark):
    ratings = spark.createDataFrame([(i, i % 3 if i % 5 else None) for i in range(500)], "doc_id long, grade int")
    drawn = {tuple(r) for r in grades.draw_rated(ratings, max_rows=40).collect()}
    assert len(drawn) == 40 and all(i % 3 == g and i % 5 for i, g in drawn)
    assert drawn == {tuple(r) for r in grades.draw_rated(ratings.repartition(7), max_rows=40).collect()}


def test_nothing_rated(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = grades.fit_grades(docs.withColumn("grade", F.lit(None).cast("int")), 3)
    assert grades.grade_documents(docs, model).count() == 1 and not grades.grade_documents(docs.limit(0), model).collect()
