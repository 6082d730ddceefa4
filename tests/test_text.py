from riskframe.functions.text import clean_name, normalize_name


def test_clean_name_cases():
    assert clean_name("  GRANITE ") == "Granite"
    assert clean_name("Ｇranite") == "Granite"
    assert clean_name("Mudstone ") == "Mudstone"
    assert clean_name("\tlImEsToNe\t") == "Limestone"
    assert clean_name("") is None
    assert clean_name("   ") is None
    assert clean_name("UNKNOWN") is None
    assert clean_name(None) is None
    assert clean_name("Basalt") == "Basalt"


def test_normalize_name_column(spark):
    df = spark.createDataFrame([("  GRANITE ",), ("Ｍudstone",), ("unknown",), (None,), ("",)], "l string")
    got = [r[0] for r in df.select(normalize_name("l")).collect()]
    assert got == ["Granite", "Mudstone", None, None, None]
