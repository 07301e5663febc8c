import os
from collections import Counter, defaultdict

from ledgerwatch.plans.places import merchant_city_normalisation, merchant_city_normalisation_job, place_key, tidy


def test_spellings_of_one_place(spark):
    rows = [("DEU", "München"), ("de ", "MUNCHEN"), ("DE", "München"), ("DEU", " München."), ("FRA", "Munchen"), (None, "Oslo"), ("XX", "oslo"), ("DE", "..."), ("DE", None), ("DE", "St.  Ives"), ("DE", "ST IVES"), ("DE", "ST IVES")]
    codes = spark.createDataFrame([("DE", "DEU"), ("FR", "FRA")], "alpha2 string, alpha3 string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in merchant_city_normalisation(spark.createDataFrame(rows, "merchant_country string, merchant_city string"), codes).collect()}
    assert len(got) == 10
    assert {got[k] for k in rows[:3]} == {("DE", "München")}
    assert got[rows[3]] == ("DE", "München") and got[rows[4]] == ("FR", "Munchen")
    assert got[rows[5]] == (None, "Oslo") and got[rows[6]] == ("XX", "oslo")
    assert got[rows[7]] == ("DE", None)
    assert got[rows[9]] == got[rows[10]] == ("DE", "ST IVES")


def test_sample_feed_against_brute_force(spark, folder_odd):
    read = lambda t: spark.read.parquet(os.path.join(folder_odd, f"{t}.parquet"))
    alpha2 = defaultdict(list)
    for r in read("country_codes").collect():
        alpha2[r["alpha2"]].append(r["alpha2"])
        alpha2[r["alpha3"]].append(r["alpha2"])
    pairs = [tuple(r) for r in read("bank_transactions").select("ea_merchant_country", "ea_merchant_city").collect()]
    pairs += [tuple(r) for r in read("card_terminals").select("merchant_country", "merchant_city").collect()]
    code = lambda c: None if c is None else min(alpha2.get(c.strip(" ").upper(), [c.strip(" ").upper()]))
    uses = defaultdict(Counter)
    for country, city in pairs:
        if city is not None:
            uses[code(country), place_key(city)][tidy(city)] += 1
    best = {k: min(c, key=lambda t: (-c[t], t)) if k[1] else None for k, c in uses.items()}
    expected = {(c, t): (code(c), best[code(c), place_key(t)]) for c, t in pairs if t is not None}
    rows = merchant_city_normalisation_job(spark, folder_odd).collect()
    assert len(rows) == len(expected)
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == expected
