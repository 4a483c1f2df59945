from pyspark.sql import functions as F

from spokes.functions.numeric import percent_label, percent_of, share_label
from spokes.functions.text import title_case


def test_title_case_words_of_letters_and_digits(spark):
    df = spark.createDataFrame(
        [("O'HARE",), ("SHARED-LANE",), ("63RD ST",), ("o'brien",), (None,), ("  N  ELM ",), ("ÉCOLE ÜBER",)],
        "s string",
    )
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["O'Hare", "Shared-Lane", "63rd St", "O'Brien", None, "  N  Elm ", "École Über"]


def test_percent_label_rounds_exactly(spark):
    df = spark.createDataFrame([(57, 200), (0, 0), (1, 3), (2, 3), (1, 8)], "p long, t long")
    got = [tuple(r) for r in df.select(percent_label("p", "t"), share_label("p", "t"), percent_of("p", "t")).collect()]
    assert got[0][:2] == ("29%", "29.00%")
    assert got[1] == (None, None, None)
    assert got[2][:2] == ("33%", "33.00%") and got[3][:2] == ("67%", "67.00%")
    assert got[4][0] == "13%"
