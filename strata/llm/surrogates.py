"""Replacement of personal data by surrogates.

Each detected value gets a keyed replacement of its own kind: an address stays an address, a
name keeps its title, gender and script, a number its grouping. The same value gets the same
surrogate in every document, and the same surname the same new one in every name, so references
still match. No two values share a surrogate. All of it is built from SQL functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.corpus import read_table, written

EMAIL = r"[\p{L}\p{M}\p{N}_.%+-]+@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)+"
IP = r"(?<!\d)(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
#: Public, private and link-local addresses; the words of a program, such as std::add, are none.
IPV6 = (r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
        r"|(?:[23][0-9A-Fa-f]{3}|[Ff][CcDd][0-9A-Fa-f]{2}|[Ff][Ee][89ABab][0-9A-Fa-f])(?::[0-9A-Fa-f]{1,4}){0,6}::"
        r"(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])")
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<!\d)\(\d{2,4}\) ?\d{3,4}[ .-]\d{3,4}(?!\d)"
#: Numbers without a country code, in groupings that dates, amounts and serial numbers do not have:
#: 212-555-0187, 8 495 123-45-67, 030 5551234, 020 7946 0958, 089 123 45 67, (030) 5551234, 06 12 34 56 78.
NATIONAL = (r"(?<!\w)(?<!\w[/-])(?<!\d[.,])(?:"
            r"(?:1[ .-])?(?:[2-9]\d{2}-[2-9]\d{2}-\d{4}|[2-9]\d{2}\.[2-9]\d{2}\.\d{4}|[2-9]\d{2} [2-9]\d{2}[ -]\d{4})"
            r"|(?:8[ -]?)?(?:\(\d{3,4}\) ?|\d{3}[ -])\d{3}[ -]\d{2}[ -]\d{2}"
            r"|0[1-9]\d{1,3}[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,5}|\d{3}[ -]\d{2}[ -]\d{2})"
            r"|0[1-9](?:[ -]\d{7,8}| \d{4} \d{4}|(?:[ .-]\d{2}){4})"
            r"|\(0\d{1,4}\) ?\d{5,8})(?!\w|[.,/-]\d)")
#: Card numbers in one piece or in the groups that stand on a card. Their last digit is a check digit.
CARD = r"(?<!\w)(?:4\d{12}|\d{14,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w|\.\d)"
NUMBER = rf"(?<![\w-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-])|{CARD}"
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
SECRET = r"(?<!\w)(?:[0-9a-f]{32,128}|(?:AKIA|ghp_|sk-|xox[abp]-)[\w-]{12,})(?!\w)"
#: Long hexadecimal strings are secrets behind a word that says so; others are checksums.
SECRET_IN_TEXT = (r"(?<!\w)(?:(?=[0-9a-f]{32})(?<=(?i:key|token|secret|password|passwd|pwd|auth|bearer|credential)s?[\"']?\s{0,3}(?:[:=]|is)?\s{0,3}[\"']?)"
                  r"[0-9a-f]{32,128}|(?:AKIA|ghp_|sk-|xox[abp]-)[\w-]{12,})(?!\w)")
#: Titles by the gender they tell.
WOMAN = "Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|Г-жа"
MAN = "Mr|Herr|Monsieur|Sr|Señor|Г-н"
NAME = rf"(?<!\w)(?:{WOMAN}|{MAN}|Dr|Prof)\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
ANY = "|".join((EMAIL, IP, IPV6, PHONE, NUMBER, IBAN, SECRET_IN_TEXT, NATIONAL, NAME))

#: Given names by gender and syllables of surnames, in Latin and in Cyrillic letters.
WOMEN = {"latin": "Ada Clara Emma Irene Laura Marta Nora Olivia Paula Rita Sara Vera",
         "cyrillic": "Анна Вера Дарья Елена Ирина Мария Нина Ольга"}
MEN = {"latin": "Adam Bruno David Emil Felix Hugo Ivan Leo Martin Oscar Paul Victor",
       "cyrillic": "Антон Борис Виктор Иван Лев Максим Олег Павел"}
SYLLABLES = {"latin": "bar bel cor dan der fen gar hol kar lan lin mar mon nor pel ran ros sel tam ver",
             "cyrillic": "бар бел вер гор дан кар лан мар нор пел рос сел там"}


def _digest(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that nobody can tell without the key."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def _number(digest: Column, at: int, below: int) -> Column:
    """A number from six digits of the digest."""
    return (F.conv(F.substring(digest, 6 * at + 1, 6), 16, 10).cast("int") % below).cast("int")


def _pick(words: str, digest: Column, at: int) -> Column:
    options = F.split(F.lit(words), " ")
    return F.get(options, _number(digest, at, len(words.split())))


def _word(script: str, digest: Column, syllables: int) -> Column:
    """A capitalised word of so many syllables."""
    parts = []
    for i in range(syllables):
        if i and i % 10 == 0:  # a digest has the digits of ten
            digest = F.sha2(digest, 256)
        parts.append(_pick(SYLLABLES[script], digest, i % 10))
    return F.initcap(F.concat(*parts))


def _same_shape(value: Column, digest: Column) -> Column:
    """Each digit replaced by another and each letter by an ASCII one of its case; all else, and so the format, stays."""
    stream = F.concat(digest, F.sha2(digest, 256), F.sha2(F.reverse(digest), 256))

    def replaced(char: Column, i: Column) -> Column:
        n = F.conv(F.substring(stream, i % 94 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        return (F.when(char.rlike("[0-9]"), F.substring(F.lit("0123456789"), n % 10 + 1, F.lit(1)))
                .when(char.rlike(r"\p{Lu}"), F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), n % 26 + 1, F.lit(1)))
                .when(char.rlike(r"[\p{L}\p{M}]"), F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), n % 26 + 1, F.lit(1)))
                .otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def _is_cyrillic(value: Column) -> Column:
    return value.rlike(r"\p{IsCyrillic}[\p{L}'-]+$")


def _surname(value: Column) -> Column:
    """The surname in a detected name, in small letters; null for all other values."""
    return F.when(value.rlike(f"^(?:{NAME})$"), F.lower(F.element_at(F.split(value, " "), -1)))


def _new_surname(surname: Column, attempt: int, key: str) -> Column:
    digest = _digest(key, surname, F.lit(str(attempt)))
    return F.when(_is_cyrillic(surname), _word("cyrillic", digest, 3 + attempt)).otherwise(_word("latin", digest, 3 + attempt))


def surrogate(value: Column, family: Column, attempt: int, key: str) -> Column:
    """The replacement of a detected value, for a name with the surname `family`.

    Each further attempt gives another one that is longer, so that there are always enough.
    """
    # Spellings that differ in case only are told apart once they collide.
    digest = _digest(key, value if attempt else F.lower(value), F.lit(str(attempt)))
    more = F.substring(F.sha2(F.concat(F.lit("more"), digest), 256), 1, 2 * attempt)
    more_digits = F.translate(more, "abcdef", "012345")
    words = F.split(value, " ")

    def person(script: str) -> Column:
        woman = F.when(value.rlike(f"^(?:{WOMAN})\\b"), True).when(value.rlike(f"^(?:{MAN})\\b"), False).otherwise(
            _number(digest, 1, 2) == 0)
        given = F.when(woman, _pick(WOMEN[script], digest, 0)).otherwise(_pick(MEN[script], digest, 0))
        if not attempt:
            return F.concat_ws(" ", words[0], F.when(F.size(words) > 2, given), family)
        second = F.concat(F.lit("-"), _word(script, F.sha2(digest, 256), attempt))
        return F.when(F.size(words) > 2, F.concat_ws(" ", words[0], F.concat(given, second), family)).otherwise(
            F.concat(words[0], F.lit(" "), family, second))

    # Addresses of four numbers cannot grow. When they run short, one of the longer kind follows.
    long_address = F.concat(F.lit("fd"), F.substring(digest, 1, 2), *(
        F.concat(F.lit(":"), F.substring(digest, 4 * i + 3, 4)) for i in range(7)))
    address = long_address if attempt > 3 else F.concat_ws(
        ".", F.lit("10"), *(_number(digest, i, 256).cast("string") for i in range(3)))
    prefix = F.regexp_extract(value, "^(AKIA|ghp_|sk-|xox[abp]-)?", 0)
    secret = F.concat(prefix, F.substring(F.concat(digest, F.sha2(digest, 256)), F.lit(1), F.length(value) - F.length(prefix)), more)
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=\D)|[A-Z]{2})?", 0)
    return (F.when(value.contains("@"), F.concat(_same_shape(F.substring_index(value, "@", 1), digest), more, F.lit("@"),
                                                 _same_shape(F.element_at(F.split(F.substring_index(value, "@", -1), r"\."), 1), F.sha2(digest, 256)),
                                                 F.lit(".example.org")))
            .when(value.rlike(f"^(?:{IP})$"), address)
            .when(value.rlike(f"^(?:{IPV6})$"), long_address)
            .when(value.rlike(f"^(?:{SECRET})$"), secret)
            .when(family.isNotNull(), F.when(_is_cyrillic(value), person("cyrillic")).otherwise(person("latin")))
            .otherwise(F.concat(country, _same_shape(F.regexp_replace(value, r"^(\+\d{1,3}(?=\D)|[A-Z]{2})", ""), digest), more_digits)))


def _one_each(values: DataFrame, made: Callable[[int], Column]) -> DataFrame:
    """(value, surrogate) for distinct `value`s, no surrogate twice and none equal to a value.

    `made` gives the surrogate of a row at an attempt. Of values that collide the first keeps
    its surrogate, the others try again until none does.
    """
    done, attempt = None, 0
    waiting = values
    while True:
        tried = waiting.select("value", made(attempt).alias("surrogate"))
        taken = values.select(F.col("value").alias("surrogate"))
        if done is not None:
            taken = taken.unionAll(done.select("surrogate"))
        first = tried.groupBy("surrogate").agg(F.min("value").alias("value")).join(taken, "surrogate", "left_anti")
        step = written(first.select("value", "surrogate"), "surrogates")
        done = step if done is None else done.unionAll(step)
        waiting = values.join(done, "value", "left_anti")
        if waiting.isEmpty():
            return done
        attempt += 1


def assigned_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for distinct `value`s, no surrogate twice and none equal to a value.

    Each surname gets one new surname, which stands in every name that holds the old one.
    """
    named = values.select("value", _surname(F.col("value")).alias("surname"))
    surnames = written(named.where("surname is not null").groupBy("surname").count().select(F.col("surname").alias("value")), "surnames")
    # New surnames are compared in small letters, as the old ones are.
    families = _one_each(surnames, lambda attempt: F.lower(_new_surname(F.col("value"), attempt, key))).select(
        F.col("value").alias("surname"), F.initcap("surrogate").alias("family"))
    known = written(named.join(families, "surname", "left").select("value", "family"), "values-with-surnames")
    return _one_each(known, lambda attempt: surrogate(F.col("value"), F.col("family"), attempt, key))


def _is_personal(value: Column) -> Column:
    """Whether a match is personal data: what looks like a card number must have the right check digit."""
    return ~value.rlike(f"^(?:{CARD})$") | F.call_function("luhn_check", F.translate(value, " -", ""))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """`docs` as `row` with row.text replaced, and `n_replaced`.

    Whole texts are searched. A null text stays null. Equal values, also in repeated rows, get
    equal surrogates under the same key. Texts without personal data are not moved.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    marked = docs.select(F.struct("*").alias("row"), "text").withColumn("values", F.coalesce(found, F.array().cast("array<string>"))).withColumn(
        "n_replaced", F.size(F.filter("values", _is_personal)))
    some = written(marked.where("n_replaced > 0").select("row", "values", "n_replaced"), "personal-data")
    each = some.select(F.explode(F.filter("values", _is_personal)).alias("value")).groupBy("value").count().select("value")
    surrogates = assigned_surrogates(written(each, "personal-values"), key)
    # Texts that share a hash share the list of their surrogates; each value is looked up in it.
    text_key = F.xxhash64("row.text").alias("text_key")
    lists = (some.select(text_key, F.explode("values").alias("value")).distinct().join(surrogates, "value")
             .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("surrogates")))
    between = F.split("row.text", ANY, -1)
    parts = F.zip_with(between, F.transform("values", lambda v: F.coalesce(F.col("surrogates")[v], v)),
                       lambda text, new: F.concat(text, F.coalesce(new, F.lit(""))))
    replaced = (some.select("*", text_key).join(lists, "text_key")
                .select(F.col("row").withField("text", F.array_join(parts, "")).alias("row"), "n_replaced"))
    return marked.where("n_replaced = 0").select("row", "n_replaced").unionAll(replaced)


def documents_without_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and how many were put in.

    The key is the session's setting `strata.surrogates.key`. Without one a random key is drawn, which nobody
    knows; the surrogates of two runs then differ.
    """
    key = spark.conf.get("strata.surrogates.key", None) or secrets.token_hex()
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return pseudonymised(docs, key).select("row.doc_id", "row.text", "n_replaced")
