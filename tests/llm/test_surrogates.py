"""Surrogates on personal data that is made up for the test."""

import re

from pyspark.sql import functions as F

from strata.llm import surrogates
from tests.llm.odd_rows import no_documents, odd_documents

TEXT = ("Mrs Anna Keller (anna.keller@firm.example, +49 (030) 555-1234) met Mr Tom Brown at 10.20.30.40. "
        "Card 4111 1111 1111 1111, key 0123456789abcdef0123456789abcdef. Mrs Anna Keller paid.")


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in surrogates.pseudonymised(docs, key).orderBy("row.doc_id").select("row.text").collect()]


def test_same_kind_same_value_same_surrogate(spark):
    first, second = replaced(spark, [TEXT, "Write to anna.keller@firm.example now"])
    for value in ("Keller", "Brown", "anna.keller", "555-1234", "10.20.30.40", "4111", "0123456789abcdef"):
        assert value not in first + second
    names = re.findall(r"(Mrs|Mr) (\w+) (\w+)", first)
    assert names[0] == names[2] and names[0][1] in surrogates.WOMEN["latin"] and names[1][1] in surrogates.MEN["latin"]
    assert re.search(r"\+49 \(\d{3}\) \d{3}-\d{4}\) met", first) and re.search(r"Card \d{4} \d{4} \d{4} \d{4}, key [0-9a-f]{32}\.", first)
    assert re.search(r"\((\S+@\S+),", first)[1] in second
    assert replaced(spark, [TEXT], "another key")[0] != first


def test_no_two_values_share_a_surrogate(spark):
    # Far more names than given names and short surnames can tell apart at the first attempt.
    values = spark.range(20_000).select(F.concat(F.lit("Mr "), F.initcap(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"))).alias("value"))
    found = surrogates.assigned_surrogates(values, "k")
    assert found.count() == found.select("surrogate").distinct().count() == 20_000


def test_values_that_look_alike_get_surrogates_of_their_own(spark):
    values = ["-@-.com", "-@-.net", "a@b.example", "a@b.EXAMPLE", "Mr Smith", "Mr SMITH", "Г-н Иванов", "+1 23 45 67", "2001:db8::1", "2001:DB8::1"]
    values += [f"Mr {given} Smith" for given in ("John", "Jon", "JOHN", *(f"J{a}{b}" for a in "aeiou" for b in "aeiou"))]
    found = surrogates.assigned_surrogates(spark.createDataFrame([(v,) for v in values], "value string"), "k").collect()
    assert len(found) == len({r.surrogate for r in found}) == len(values)


def test_a_surname_is_replaced_alike_in_every_name(spark):
    # More surnames than the shortest new ones; the families must hold together all the same.
    surname = F.initcap(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"))
    families = spark.range(10, 12_010).select(surname.alias("surname"))
    values = families.select(F.explode(F.array(*(F.concat(F.lit(start), "surname") for start in ("Mr ", "Mrs Anna ")))).alias("value"))
    new = surrogates.assigned_surrogates(values, "k").select(
        F.element_at(F.split("value", " "), -1).alias("old"), F.element_at(F.split("surrogate", " "), -1).alias("new")).distinct()
    assert new.count() == new.select("old").distinct().count() == new.select("new").distinct().count() == 12_000


def test_national_numbers_and_long_addresses_are_found(spark):
    # All numbers and addresses are made up.
    values = ["212-555-0187", "1-212-555-0187", "212.555.0187", "030 5551234", "0171-5550187", "030/5551234", "020 7946 0958",
              "01632 960 983", "(030) 5551234", "06 12 34 56 78", "8 (495) 123-45-67", "2001:db8::1", "fe80::1ff:fe23:4567:890a",
              "2001:db8:0:0:8:800:200c:417a"]
    for value, text in zip(values, replaced(spark, [f"Call {value}, then {value}." for value in values])):
        first, second = re.fullmatch(r"Call (.+), then (.+)\.", text).groups()
        assert first == second
        assert first != value and not set(re.findall(r"[0-9]{4,}", value)) & set(re.findall(r"[0-9]{4,}", first))


def test_clean_numbers_stay(spark):
    texts = ["On 2024-05-06 at 12:30:45, 01-2024, 05/2024 and 09.11.2001.", "1,234,567.89 or 1.234.567,89 or 0.030 555",
             "Version 10.2.3, order 2024-000123, pages 212-555", "std::vector, a::b, Face::add, 10:20:30", "007 123456 and 12 345 678", "12 34 56"]
    assert replaced(spark, texts) == texts


def test_odd_rows_pass_unchanged(spark):
    docs = odd_documents(spark)
    got = surrogates.pseudonymised(docs, "k").select("row.*")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, docs.collect()))
    assert surrogates.pseudonymised(no_documents(spark), "k").count() == 0


def test_addresses_with_other_letters_leave_nothing_behind(spark):
    # The address is made up.
    new, again = replaced(spark, ["Mail jürgen.müller@straße.example today", "jürgen.müller@straße.example"])
    assert re.fullmatch(r"Mail [a-z]+\.[a-z]+@[a-z]+\.example\.org today", new) and again in new
    assert not set(new.split()[1].split("@")[0].split(".")) & {"jürgen", "müller"}


def test_time_stamps_and_checksums_stay(spark):
    # The card number and the token are made up.
    clean = ["At 1700000000000 or 1700000000000000 ms.", "Commit 2fd4e1c67a2d28fced849ee1bb76e7391b93eb12 broke it.",
             "Order 4111 1111 1111 1112."]
    assert replaced(spark, clean) == clean
    card, token, both = replaced(spark, ["4111111111111111 27.65.9.1", 'token = "2fd4e1c67a2d28fced849ee1bb76e7391b93eb12"',
                                         "Order 4111 1111 1111 1112 with card 4111 1111 1111 1111."])
    assert re.fullmatch(r"\d{16,} 10\.\d+\.\d+\.\d+", card) and "4111" not in card
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', token) and "2fd4e1c6" not in token
    assert both.startswith("Order 4111 1111 1111 1112 with card ") and "1111 1111 1111 1111" not in both
