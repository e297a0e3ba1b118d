from roomheat.functions.text import canonical_name


def test_capitals_are_lowered_letter_by_letter(spark):
    names = ["ΟΔΟΣ", "οδοσ", " 　Games\t", "İx", "None"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(canonical_name(df.name)).collect()]
    assert got == ["οδοσ", "οδοσ", "games", "ix", "none"]
