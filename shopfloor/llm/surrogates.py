"""Personal data and secrets replaced by surrogates.

What is found keeps its kind, format, script and gender: a phone number stays one with its
country code and punctuation, a card number passes its check digit, a woman's name in
Cyrillic letters becomes another. Surrogates come from a keyed hash of the evened-out value,
so one person's number gets the same surrogate in every text and spelling, and nobody without
the key can tell the value.

Two values could get the same surrogate, or one that belongs to somebody in the corpus. All
distinct values are therefore checked together, and those that clash draw again until none
does. Only these few need a look-up when texts are rewritten; the others follow from the hash.
Tables written on the way hold values encrypted, and query plans don't show the key.

A person is found by a title or a listed given name before a capitalised one; from then on
each of the names counts wherever the same text has it. Persons whose given name is not
listed and who have no title are not found. Nor are Spanish phone numbers in three groups of
three without a country code, which look like any large number.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import given_names
from shopfloor.llm.staging import stage

# Given names by script and gender. A name is replaced by another of its list.
GIVEN_NAMES = (given_names.LATIN_WOMEN, given_names.LATIN_MEN, given_names.CYRILLIC_WOMEN, given_names.CYRILLIC_MEN)
TITLES = "Mr Mrs Ms Dr Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
LATIN_SYLLABLES = "ba be bo da de do fa fe ga go ha he ka ko la le lo ma me mo na ne no pa po ra re ro sa so ta to".split()
CYRILLIC_SYLLABLES = "ба бе бо да де до ва ве га го жа за ка ко ла ле ло ма ме мо на не но па по ра ре ро са со та то".split()
MAX_ROUNDS = 100
# Words that follow a listed name in the names of places and institutions.
NOT_FAMILY = (
    "Church City County Street Avenue Road Square University College School Hospital Island River Lake Bay Beach Park Day "
    "Kirche Kirchen Straße Platz Église Rue Iglesia Calle Chile Cuba España México Argentina Colombia Perú France Italia"
).split()
# What explained plans leave out: the key, also as bytes, and lists of given names in the key's order.
REDACTED = r"surrogate-key-[0-9a-f]{64}|0x[0-9A-Fa-f]{64}|\[\p{Lu}[\p{L}', -]{1000,}+"


def _any_of(words: list[str]) -> str:
    """A pattern for any of ``words`` that reads shared beginnings once."""
    following: dict[str, list[str]] = {}
    for word in words:
        if word:
            following.setdefault(word[0], []).append(word[1:])
    rest = "|".join(first + _any_of(ends) for first, ends in following.items())
    return f"(?:{rest})" + "?" * ("" in words) if rest else ""


_GIVEN = _any_of([name for names in GIVEN_NAMES for name in names])
_GIVENS = rf"{_GIVEN}(?:[ -]{_GIVEN})*(?: \p{{Lu}}\.)* "
PERSON = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:(?:{'|'.join(TITLES)})\.? )+(?:{_GIVENS})?|{_GIVENS})"
    r"(?:(?:von|van|vom|zu|de|del|der|den|la|le|di|da|du|dos) ){0,3}"
    rf"(?!(?:{'|'.join(NOT_FAMILY)})(?!\p{{L}}))"
    r"\p{Lu}(?=['’]?\p{L})\p{L}*(?:['’-]\p{L}{2,})*"
)
# A value after a key word and a sign, with or without white space and quotes around them. Only
# the value is matched. Prose goes on after "secret: " and "token: ", so a bare word needs a digit there.
_SIGN = r"(?i:passw(?:or)?d|secret|token|api[_-]?key)[\"'`]?\s{0,4}[=:]\s{0,4}"
_ASSIGNED = (
    rf"(?<=[=:\s\"'`])(?:(?<={_SIGN}\")[^\"\n]{{1,200}}(?=\")|(?<={_SIGN}')[^'\n]{{1,200}}(?=')"
    rf"|(?<={_SIGN}[\"'`]?)(?:(?<!(?i:secret|token)\s{{0,4}}:\s{{1,4}})|(?=[^\s\d]*\d))(?![\"'`])[^\s,;]*[^\s,;.\"'`])"
)
_SUBSCRIBER = r"(?:\d{2,4}(?:[ -]\d{2,4}){1,2}|\d{5,9})(?!\d)"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9](?:[A-Za-z0-9-]*\.)+[A-Za-z]{2,}",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "address6": r"(?=[a-fA-F:]*\d)(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\w:])",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "card": r"(?<!\d)(?:4\d{12}|\d{14,19}|\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4})(?!\d)",
    "phone": r"\+3[34](?:[ .-]?\(0\))?(?:[ .-]?\d){9}(?!\d)"
    rf"|\+4[1349][ .-]?(?:\(0\)[ .-]?)?(?:\(\d{{2,5}}\)|\d{{2,5}})[ ./-]{{1,3}}{_SUBSCRIBER}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)"
    r"|(?<![\d.,+-])(?:0[1-9](?:[ .-]?\d\d){4}|[6-9]\d\d \d\d \d\d \d\d|9\d \d{3} \d\d \d\d)(?![.,-]?\d)"
    rf"|(?<![\d.,+-])(?:\(0[1-9]\d{{1,4}}\)|0[1-9]\d{{1,4}})[ /-]{{1,3}}{_SUBSCRIBER}",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "secret": r"(?<!\w)(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{20,}|sk-[A-Za-z0-9]{20,})(?!\w)"
    rf"|{_ASSIGNED}",
}
# What is found starts with a digit, "+" or "(", or else not within a word; most places are passed over by that.
ANY = rf"(?:(?=[\d+(])|(?<![a-zA-Z]))(?:{'|'.join(f'(?:{pattern})' for pattern in PATTERNS.values())})"
# Length of country codes: all that begin otherwise have three digits.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|\(0\)"


def _listed(names: list[str]) -> Column:
    return F.split(F.lit(" ".join(names)), " ")


def _kind(found: Column) -> Column:
    digits = F.char_length(F.regexp_replace(found, "\\D", ""))
    names = _listed([name for group in GIVEN_NAMES for name in group])
    return (
        F.when(found.contains("@") & found.rlike(f"^{PATTERNS['email']}$"), "email")
        .when(found.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "address")
        .when(found.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social")
        .when(found.rlike(r"^[\d -]+$") & (digits >= 13), F.when(_is_card(F.regexp_replace(found, "\\D", "")), "card").otherwise("number"))
        .when(found.rlike(f"^{PATTERNS['iban']}$") & ~found.rlike("^AKIA"), "iban")
        .when(found.rlike(r"^[+(\d][\d ()./-]+$") & (digits >= 8), "phone")
        .when(F.array_contains(names, found), "given")
        .when(found.rlike(r"^\p{Lu}[\p{L}'’-]+$") & ~found.rlike("^AKIA"), "family")
        .otherwise("secret")
    )


def _plain(kind: Column, found: Column) -> Column:
    """What all spellings of a value have in common."""
    digits = F.regexp_replace(found, "\\D", "")
    return (
        F.when(kind.isin("email", "family"), F.lower(found))
        .when(kind == "iban", F.replace(found, F.lit(" ")))
        .when(kind == "phone", F.regexp_replace(F.regexp_replace(found, COUNTRY, ""), r"^\D*0|\D", ""))
        .when(kind.isin("card", "social"), digits)
        .otherwise(found)
    )


def _check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` followed by it a valid card number."""
    size = F.char_length(digits)
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(
        F.sequence(F.lit(1), size),
        F.lit(0),
        lambda sum_, i: sum_
        + F.when((size - i) % 2 == 0, doubled(F.substring(digits, i, F.lit(1)).cast("int"))).otherwise(
            F.substring(digits, i, F.lit(1)).cast("int")
        ),
    )
    return F.pmod(-total, F.lit(10)).cast("string")


def _is_card(digits: Column) -> Column:
    size = F.char_length(digits)
    return _check_digit(F.substring(digits, F.lit(1), size - 1)) == F.substring(digits, size, F.lit(1))


def _iban_check(country: Column, account: Column) -> Column:
    """The two check digits of a bank account number: what makes the remainder by 97 one."""

    def remainder(so_far: Column, character: Column) -> Column:
        letter = character.rlike("[A-Z]")
        return F.when(letter, so_far * 100 + F.ascii(character) - 55).otherwise(so_far * 10 + F.ascii(character) - 48) % 97

    whole = F.split(F.concat(account, country, F.lit("00")), "")
    return F.lpad((98 - F.aggregate(whole, F.lit(0), remainder)).cast("string"), 2, "0")


def _surrogate(kind: Column, plain: Column, draw: Column, key: str) -> Column:
    """The surrogate of an evened-out value, for all kinds but given names."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, plain, draw.cast("string")), 512)

    def number(i: Column | int) -> Column:
        at = i if isinstance(i, Column) else F.lit(i)
        return F.conv(F.substring(stream, 2 * F.pmod(at, F.lit(64)) + 1, F.lit(2)), 16, 10).cast("int")

    def pick(characters: str, i: Column) -> Column:
        return F.substring(F.lit(characters), number(i) % len(characters) + 1, F.lit(1))

    def letters(n: Column | int) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), n - 1 if isinstance(n, Column) else F.lit(n - 1)), lambda i: pick("abcdefghijklmnopqrstuvwxyz", i)), "")

    digits = F.translate(stream, "abcdef", "012345")
    size = F.char_length(plain)
    # Reserved domains never belong to anybody.
    domain = F.element_at(F.array(*map(F.lit, ("example.com", "example.net", "example.org"))), number(63) % 3 + 1)
    email = F.concat(letters(10), F.lit("."), F.substring(digits, 100, 2), F.lit("@"), domain)
    address = F.concat_ws(".", *((number(i) % 223 + 1).cast("string") for i in range(4)))
    most = F.concat(F.substring(plain, 1, 1), F.substring(digits, F.lit(2), size - 2))
    card = F.concat(most, _check_digit(most))
    # Area codes and exchanges begin with 2 to 9.
    lead = lambda i: (number(i) % 8 + 2).cast("string")
    american = F.concat(lead(1), F.substring(digits, 5, 2), lead(2), F.substring(digits, 7, 6))
    # Elsewhere the first digit tells mobile numbers.
    phone = F.when(size == 10, american).otherwise(F.concat(F.substring(plain, 1, 1), F.substring(digits, F.lit(5), size - 1)))
    only_hex = plain.rlike("^[0-9a-f:]+$")
    prefix = F.regexp_extract(plain, "^(AKIA|gh[pousr]_|sk-)", 1)
    shaped = F.transform(
        F.split(F.substring(plain, F.char_length(prefix) + 1, size), ""),
        lambda c, i: F.when(c.rlike("[0-9]"), pick("0123456789", i))
        .when(c.rlike("[a-z]"), F.when(only_hex, pick("abcdef", i)).otherwise(pick("abcdefghijklmnopqrstuvwxyz", i)))
        .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
        .otherwise(c),
    )
    # Short secrets have few equals, so later draws grow longer.
    secret = F.concat(prefix, F.array_join(shaped, ""), F.substring(stream, F.lit(1), F.greatest(draw - 2, F.lit(0))))
    account = F.array_join(F.slice(shaped, F.lit(5), F.greatest(size - 4, F.lit(0))), "")
    country = F.substring(plain, 1, 2)
    syllables = F.when(plain.rlike("\\p{IsCyrillic}"), F.array(*map(F.lit, CYRILLIC_SYLLABLES))).otherwise(
        F.array(*map(F.lit, LATIN_SYLLABLES))
    )
    ending = F.when(plain.rlike("(ова|ева|ина|ая)$"), "ова").when(plain.rlike("(ов|ев|ин|ий)$"), "ов").otherwise("")
    parts = F.transform(F.sequence(F.lit(0), F.lit(3) + F.least(draw, F.lit(20))), lambda i: F.element_at(syllables, number(i) % 32 + 1))
    family = F.concat(F.array_join(parts, ""), ending)
    return (
        F.when(kind == "email", email)
        .when(kind == "address", address)
        .when(kind == "card", card)
        .when(kind == "iban", F.concat(country, _iban_check(country, account), account))
        .when(kind == "phone", phone)
        .when(kind == "social", F.substring(digits, 1, 9))
        .when(kind == "family", family)
        .otherwise(secret)
    )


def _other_given(found: Column, key: str) -> Column:
    """Another given name of the same script and gender; different names stay different.

    The key puts each list in an order of its own, in which the next name follows, so a name
    whose surrogate is known tells nothing about others.
    """
    result = found
    for names in GIVEN_NAMES:
        ordered = sorted(names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        following = dict(zip(ordered, ordered[1:] + ordered[:1]))
        at = F.array_position(_listed(names), found)
        result = F.when(at > 0, F.element_at(_listed([following[name] for name in names]), at.cast("int"))).otherwise(result)
    return result


def _in_format(kind: Column, found: Column, surrogate: Column) -> Column:
    """The surrogate spelled as the value was found."""
    characters = F.split(found, "")
    digits_from = lambda i: F.char_length(F.regexp_replace(F.substring(found, i + 1, F.char_length(found)), "\\D", ""))
    filled = F.transform(
        characters,
        lambda c, i: F.when(
            c.rlike("[0-9]") & (digits_from(i) <= F.char_length(surrogate)),
            F.substring(surrogate, F.char_length(surrogate) - digits_from(i) + 1, F.lit(1)),
        ).otherwise(c),
    )
    spaced = F.transform(
        characters,
        lambda c, i: F.when(c == " ", c).otherwise(
            F.substring(surrogate, F.char_length(F.replace(F.substring(found, F.lit(1), i + 1), F.lit(" "))), F.lit(1))
        ),
    )
    capital = F.concat(F.upper(F.substring(surrogate, 1, 1)), F.substring(surrogate, F.lit(2), F.char_length(surrogate)))
    name = F.when((found == F.upper(found)) & (F.char_length(found) > 1), F.upper(surrogate)).otherwise(capital)
    return (
        F.when(kind.isin("card", "phone", "social"), F.array_join(filled, ""))
        .when(kind == "iban", F.array_join(spaced, ""))
        .when(kind == "family", name)
        .otherwise(surrogate)
    )


def _entity(found: Column) -> Column:
    return F.transform(F.array(_kind(found)), lambda kind: F.struct(kind.alias("kind"), _plain(kind, found).alias("plain")))[0]


def _names(text: Column) -> Column:
    """Names of the persons in a text, each once."""
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), lambda name: F.split(name, r" |-(?=\p{Lu})")))
    names = F.array_distinct(F.filter(words, lambda word: word.rlike(r"^\p{Lu}[\p{L}'’-]+$") & ~word.isin(TITLES)))
    family = F.filter(names, lambda name: _kind(name) == "family")
    return F.array_union(names, F.transform(family, F.upper))


def _pattern(names: Column) -> Column:
    """What is replaced in a text with these names."""
    mentions = F.concat(F.lit(ANY + r"|(?=\p{Lu})(?<!\p{L})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, mentions).otherwise(F.lit(ANY))


def _with_found(rows: DataFrame) -> DataFrame:
    """``rows`` with the names in their ``body`` and all that is to be replaced there."""
    named = rows.withColumn("names", _names(F.coalesce("body", F.lit(""))))
    return named.withColumn("found", F.regexp_extract_all(F.coalesce("body", F.lit("")), _pattern(F.col("names")), F.lit(0)))


def _stage_sealed(values: DataFrame, name: str, key: str) -> DataFrame:
    """``stage`` for a table with a ``plain`` column, which is written encrypted."""
    cipher = F.unhex(F.substring(F.lit(key), -64, 64))
    sealed = stage(values.withColumn("plain", F.aes_encrypt(F.col("plain").cast("binary"), cipher)), name)
    return sealed.withColumn("plain", F.aes_decrypt("plain", cipher).cast("string"))


def _hidden_key(spark: SparkSession, key: str) -> str:
    """A key derived from ``key`` that explained plans of this session leave out."""
    setting = "spark.sql.redaction.string.regex"
    known = spark.conf.get(setting, None)
    if REDACTED not in (known or ""):
        spark.conf.set(setting, f"{known}|{REDACTED}" if known else REDACTED)
    return "surrogate-key-" + hashlib.sha256(key.encode()).hexdigest()


def assign_draws(values: DataFrame, key: str) -> DataFrame:
    """(kind, plain, draw) for the distinct ``values`` (kind, plain) that don't keep their first draw."""
    drawn = _stage_sealed(values.withColumn("draw", F.lit(0)), "surrogate-draws", key)
    for _ in range(MAX_ROUNDS):
        named = drawn.withColumn("surrogate", _surrogate(F.col("kind"), F.col("plain"), F.col("draw"), key))
        # The value with fewest draws keeps a surrogate; nobody gets a real value of the corpus.
        owners = named.groupBy("kind", "surrogate").agg(F.min(F.struct("draw", "plain"))["plain"].alias("owner"))
        real = values.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("real"))
        checked = named.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = F.col("real").isNotNull() | (F.col("owner") != F.col("plain"))
        state = _stage_sealed(checked.select("kind", "plain", "draw", clash.alias("clash")), "surrogate-draws", key)
        if state.where("clash").isEmpty():
            return state.where("draw > 0").select("kind", "plain", "draw")
        drawn = state.select("kind", "plain", (F.col("draw") + F.col("clash").cast("int")).alias("draw"))
    raise ValueError("some kind of value has too few surrogates for the values in the corpus")


def replace_personal_data(
    docs: DataFrame, key: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with the same columns, personal data and secrets in the text replaced.

    ``key`` is a secret string; runs with the same key and corpus give the same surrogates.
    Without one, a new key is made and forgotten. Null and empty texts stay as they are, and
    so does every character outside what is found. Rows may repeat or lack an id.
    """
    key = _hidden_key(docs.sparkSession, key or secrets.token_hex(32))
    mentions = _stage_sealed(
        _with_found(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body")))
        .select("id", F.explode(F.array_distinct("found")).alias("found"))
        .select("id", _entity(F.col("found")).alias("entity"))
        .select("id", "entity.*")
        .where("kind not in ('given', 'number')")
        .distinct(),
        "mentions",
        key,
    )
    draws = _stage_sealed(assign_draws(mentions.select("kind", "plain").distinct(), key), "later-draws", key)
    entry = F.struct(F.concat_ws(":", "kind", "plain").alias("entity"), "draw")
    later = mentions.join(draws, ["kind", "plain"]).groupBy("id").agg(F.map_from_entries(F.collect_set(entry)).alias("draws"))

    def replaced(found: Column) -> Column:
        def spelled(entity: Column) -> Column:
            drawn = F.coalesce(F.try_element_at("draws", F.concat_ws(":", entity["kind"], entity["plain"])), F.lit(0))
            new = _surrogate(entity["kind"], entity["plain"], drawn, key)
            given = _other_given(found, key)
            return F.when(entity["kind"] == "given", given).when(entity["kind"] == "number", found).otherwise(
                F.transform(F.array(new), lambda surrogate: _in_format(entity["kind"], found, surrogate))[0]
            )

        return F.transform(F.array(_entity(found)), spelled)[0]

    between = F.split(F.col("body"), _pattern(F.col("names")))
    new_text = F.array_join(
        F.zip_with(between, F.transform("found", replaced), lambda text, new: F.concat(text, F.coalesce(new, F.lit("")))), ""
    )
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    rows = _with_found(docs.select(row, F.col(id_column).alias("id"), F.col(text_column).alias("body")))
    later = later.withColumnRenamed("id", "with_id")
    changed = rows.join(later, F.col("id").eqNullSafe(F.col("with_id")), "left").select(
        "row", F.when(F.size("found") > 0, new_text).otherwise(F.col("body")).alias("new_text")
    )
    return changed.select(
        *(F.col("new_text").alias(name) if name == text_column else F.col("row")[name].alias(name) for name in docs.columns)
    )


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    return replace_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
