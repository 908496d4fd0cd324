"""Cleaning of the city table, on invented rows and against a plain Python version."""

import os
from string import ascii_lowercase, ascii_uppercase

from lattice.plans.cities import city_cleanup


def repaired(name):
    try:
        broken = name is not None and not name.isascii()
        name = name.encode("latin-1").decode("utf-8") if broken else name
    except UnicodeError:
        pass
    return name and name.strip(" ")


def cleaned(code):
    return code and code.strip(" ").translate(str.maketrans(ascii_lowercase, ascii_uppercase))


def expected(cities, countries):
    known = {cleaned(c.code) for c in countries}
    return sorted({(c.id, repaired(c.name), cleaned(c.country_code), c.district, c.population, cleaned(c.country_code) in known) for c in cities})


def check(spark, folder):
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    found = city_cleanup(spark, folder)
    assert found.columns == ["id", "name", "country_code", "district", "population", "known_country"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected(read("city").collect(), read("country").collect()), key=str)
    return {r.id: r for r in found.collect()}


def test_names_and_codes(spark, scratch_dir):
    twice = "São".encode().decode("latin-1").encode().decode("latin-1")
    names = [" Åbo ", "São".encode().decode("latin-1"), twice, "Москва", "Ãx", "plain", "", None, "\u0085"]
    codes = ["FIN", " bra", "BRA ", "rus", "XXX", None, "", "BrA", "ß"]
    rows = [(i, n, c, None, i) for i, (n, c) in enumerate(zip(names, codes))]
    spark.createDataFrame(rows + rows[:2], "id long, name string, country_code string, district string, population long").write.parquet(f"{scratch_dir}/city.parquet")
    spark.createDataFrame([("FIN", "a"), ("BRA", "b"), ("bra ", "c"), ("RUS", "d")], "code string, name string").write.parquet(f"{scratch_dir}/country.parquet")
    found = check(spark, scratch_dir)
    assert found[1].name == "São" and found[2].name == "São".encode().decode("latin-1") and found[0].name == "Åbo"
    assert [found[i].known_country for i in range(9)] == [True, True, True, True, False, False, False, True, False]


def test_whole_tables(spark, sf01, odd):
    check(spark, sf01)
    check(spark, odd)
