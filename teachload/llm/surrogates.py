"""Personal data replaced by surrogates of the same kind and form.

1. Patterns find the entities of each text. Spellings of one entity (a phone
   number with and without brackets, a name in capitals) share one canonical form.
   A name is known by a form of address; the same text's other mentions of the
   full name or the family name are then found too. A given name alone is not.
2. Each distinct entity of the corpus gets a surrogate drawn by a keyed hash:
   digits for digits, letters for letters, a card number with a valid check
   digit, a name of the same gender and script. Given and family names are drawn
   apart, so that "Anna Novak" and "Mrs Novak" still share a family name.
3. Surrogates that two entities drew, or that are themselves entities of the
   corpus, are drawn again until there are none. So distinct entities stay
   distinct, and one entity has the same surrogate in every document.
4. Surrogates are joined back to the documents with entities and written in the
   form of the text they replace. Other documents pass through untouched.

Without the key a surrogate says nothing about what it replaced.
"""

from __future__ import annotations

import hashlib
import re
import string

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teachload.sources.sinks import write_table

#: Forms of address with the gender they tell.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "г-жа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "г-н"],
    "n": ["Dr", "Prof", "Доктор"],
}
#: Given names by script and gender.
GIVEN = {
    ("latin", "f"): ["Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Sofia", "Teresa"],
    ("latin", "m"): ["Adam", "Daniel", "David", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Victor"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"],
}
#: Syllables that family names are made of, by script.
SYLLABLES = {
    "latin": ["ba", "den", "fel", "gor", "hal", "kel", "lan", "mar", "nor", "pel", "ros", "sten", "tor", "vel", "win", "zan"],
    "cyrillic": ["бал", "вер", "гор", "дан", "зор", "кал", "лам", "мир", "нор", "пол", "рад", "сол", "тар", "чер"],
}
#: A capital letter and more, with an apostrophe after the first or hyphens inside: O'Brien, Smith-Jones.
_NAME = r"[^\W\d_a-zа-я]['’]?[^\W\d_]+(?:-[^\W\d_]+)*"
_PARTICLES = r"(?:\s(?:da|de|del|della|den|der|di|do|dos|la|van|von))*"
_FORMS = {g: "|".join([*t, *map(str.upper, t)]) for g, t in TITLES.items()}
_TITLE = {g: re.compile(rf"(?:{t})\b\.?\s(?P<e>{_NAME}(?:{_PARTICLES}\s{_NAME}){{0,2}})") for g, t in _FORMS.items()}
#: A word that may be part of a name.
NAME_WORD = re.compile(rf"(?<![^\W\d_]){_NAME}")
#: Kinds by a character their texts must hold, and their patterns; the entity is group e.
MARKED = {
    "email": ("@", re.compile(r"(?<![\w.+-])(?P<e>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)")),
    "secret": (
        "=:",
        re.compile(r"(?i:token|password|secret|api_key)\s?[=:]\s?[\"']?(?P<e>(?=[+/_-]*[A-Za-z0-9])[A-Za-z0-9+/_-]{8,})"),
    ),
    "access_key": ("A", re.compile(r"(?P<e>A[KS]IA[A-Z0-9]{16})\b")),
    "iban": ("0123456789", re.compile(r"(?P<e>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b")),
}
#: Digits with what may stand between them; NUMERIC is looked for only inside.
NUMBERS = re.compile(r"[+(\d][\d .()-]{6,}")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
NUMERIC = re.compile(
    rf"(?P<ip>(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d))"
    r"|(?P<card>(?<!\d)(?:\d{4}[ -]?){3}\d{3,4}(?!\d))"
    r"|(?P<ssn>(?<!\d)\d{3}-\d{2}-\d{4}(?!\d))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]+\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\w+])(?:0|\+\d{2}[ .-]?)\d(?:[ .-]\d{2}){4}(?!\d)|(?<![\w+])[2-9]\d{9}(?!\d))"
)
#: Every entity has one of these characters, or one of these words before or in it.
HINT_CHARACTERS = r"[\p{Nd}@=:]"
_WORDS = {*(f for t in _FORMS.values() for f in t.split("|")), "AKIA", "ASIA"}
HINT_WORDS = sorted(w for w in _WORDS if not any(other in w for other in _WORDS - {w}))


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of each entity, in order and without overlaps."""
    found = []
    for kind, (marks, pattern) in MARKED.items():
        if any(mark in text for mark in marks):
            found += [(*m.span("e"), kind) for m in pattern.finditer(text)]
    for run in NUMBERS.finditer(text):
        found += [(*m.span(), m.lastgroup) for m in NUMERIC.finditer(text, *run.span())]
    for gender, pattern in _TITLE.items():
        if not any(form in text for form in _FORMS[gender].split("|")):
            continue
        found += [(*m.span("e"), f"name_{gender}") for m in pattern.finditer(text)]
    kept, end = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return sorted(kept + _mentions(text, kept))


def _mentions(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Where names among the entities ``found`` occur again between them, in full or by family name."""
    names = {canonical(kind, text[a:b]): kind for a, b, kind in found if kind.startswith("name")}
    families = {name.split()[-1] for name in names}
    out = []
    if not names:
        return out
    for start, end in zip([0, *(b for _, b, _ in found)], [*(a for a, _, _ in found), len(text)]):
        before = None
        for word in NAME_WORD.finditer(text, start, end):
            if word.group().casefold() in families:
                full = before is not None and canonical("name", text[before : word.end()])
                if full in names:
                    out.append((before, word.end(), names[full]))
                else:
                    out.append((*word.span(), "name"))
            before = word.start()
    return out


def canonical(kind: str, found: str) -> str:
    """The form that all spellings of an entity share."""
    if kind in ("phone", "card", "ssn"):
        return re.sub(r"\D", "", found)
    if kind == "iban":
        return found.replace(" ", "")
    if kind == "email" or kind.startswith("name"):
        return " ".join(found.casefold().split())
    return found


def name_parts(kind: str, value: str) -> list[tuple[str, str]]:
    """What surrogates are drawn for: a full name, for its given name, and the family name."""
    if not kind.startswith("name"):
        return [(kind, value)]
    return [(kind, value)] * (" " in value) + [("name", value.split()[-1])]


def _draws(key: str, kind: str, value: str, attempt: int):
    """An endless stream of numbers fixed by the key, the entity and the attempt."""
    block = 0
    while True:
        seed = f"{kind}|{attempt}|{block}|{value}".encode()
        yield from hashlib.blake2b(seed, key=key.encode()[:64]).digest()
        block += 1


def _pool(c: str) -> str:
    """What may stand for ``c``: digits of its script, letters of its case, or only itself."""
    if c.isdecimal():
        return "".join(chr(ord(c) - int(c) + i) for i in range(10))
    if c.isalpha():
        return string.ascii_uppercase if c.isupper() else string.ascii_lowercase
    return c


def _shaped(value: str, draws) -> str:
    """Letters for letters and digits for digits; hexadecimal stays hexadecimal."""
    hexadecimal = len(value) >= 16 and re.fullmatch(r"[0-9a-f]+", value)
    out = []
    for c in value:
        number = next(draws) * 256 + next(draws)
        pool = "0123456789abcdef" if hexadecimal else _pool(c)
        out.append(pool[number % len(pool)])
    return "".join(out)


def _check_digit(digits: str) -> str:
    """The digit that makes a card number valid (Luhn)."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def draw(key: str, kind: str, value: str, attempt: int) -> str:
    """The surrogate of a canonical entity, itself in canonical form.

    Kinds of free length grow with the attempt, so that there are always enough surrogates.
    A full name gets another given name here and keeps its family name, which has a
    surrogate of its own: so given names need to differ only within a family.
    """
    draws = _draws(key, kind, value, attempt)
    more = "0" * (attempt // 4)
    if kind == "email":
        name = _shaped(value.split("@")[0], draws)
        return f"{name}@post{_shaped('000' + more, draws)}.example.org"
    if kind == "ip":
        return ".".join(str(next(draws) % 223 + 1 if i == 0 else next(draws)) for i in range(4))
    if kind == "card":
        body = value[0] + _shaped(value[1:-1], draws)
        valid = _check_digit(value[:-1]) == value[-1]
        return body + (_check_digit(body) if valid else _shaped(value[-1], draws))
    if kind == "access_key":
        return value[:4] + _shaped(value[4:], draws)
    if kind == "iban":
        return value[:2] + _shaped(value[2:], draws)
    if kind == "phone" and len(value) > 10:
        return value[:-10] + _shaped(value[-10:], draws)
    if kind.startswith("name"):
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        pick = lambda pool: pool[(next(draws) * 256 + next(draws)) % len(pool)]
        if " " not in value:
            return "".join(pick(SYLLABLES[script]) for _ in range(3 + attempt // 4))
        genders = "fm" if kind[-1] == "n" else kind[-1]
        given = "-".join(pick([n for g in genders for n in GIVEN[script, g]]) for _ in range(1 + attempt // 2))
        return f"{given.casefold()} {value.split()[-1]}"
    return _shaped(value + more if kind == "secret" else value, draws)


def in_form_of(kind: str, found: str, surrogate: str) -> str:
    """The surrogate written as ``found`` was: its spacing, brackets or capitals."""
    if kind in ("phone", "card", "ssn", "iban"):
        rest = iter(surrogate)
        return "".join(next(rest, "") if c.isalnum() else c for c in found)
    if kind.startswith("name"):
        return surrogate.upper() if found.isupper() else surrogate.title()
    return surrogate


def _entities(docs: DataFrame) -> DataFrame:
    """``row_key, kind, value``: the distinct entities of each row."""

    def run(batches):
        for batch in batches:
            rows = [
                (key, kind, value)
                for key, text in zip(batch["row_key"], batch["text"])
                for kind, value in {
                    part for a, b, k in find_entities(text) for part in name_parts(k, canonical(k, text[a:b]))
                }
            ]
            yield pd.DataFrame(rows, columns=["row_key", "kind", "value"])

    return docs.select("row_key", "text").mapInPandas(run, "row_key long, kind string, value string")


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate``: one for each distinct entity, none shared or real."""

    @F.pandas_udf("string")
    def drawn(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([draw(key, k, v, a) for k, v, a in zip(kind, value, attempt)], dtype=object)

    table = entities.select("kind", "value").distinct().withColumn("attempt", F.lit(0))
    table = write_table(table.withColumn("surrogate", drawn("kind", "value", "attempt")), "surrogates")
    while True:
        real = table.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        first = table.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"))
        judged = table.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        again = F.col("real").isNotNull() | (F.col("first.value") != F.col("value"))
        judged = judged.select("kind", "value", "surrogate", "attempt", again.alias("again"))
        if not judged.where("again").limit(1).count():
            return table.select("kind", "value", "surrogate")
        attempt = F.col("attempt") + F.col("again").cast("int")
        renewed = judged.select("kind", "value", attempt.alias("attempt"), "surrogate", "again")
        renewed = renewed.withColumn(
            "surrogate", F.when(F.col("again"), drawn("kind", "value", "attempt")).otherwise(F.col("surrogate"))
        )
        table = write_table(renewed.drop("again"), "surrogates")


def replace_entities(
    docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced"
) -> DataFrame:
    """``docs`` with surrogates in ``text_col``, and their number in ``count_col``.

    Null and empty texts stay as they are. Repeated rows change alike. All other
    columns pass through; an input column named ``count_col`` is replaced.
    """
    columns = [c for c in docs.columns if c != count_col]
    text = F.col(text_col)
    hinted = text.rlike(HINT_CHARACTERS)
    for word in HINT_WORDS:
        hinted |= text.contains(word)
    hinted = F.coalesce(hinted, F.lit(False))
    plain = docs.where(~hinted).select(*columns, F.lit(0).alias(count_col))
    marked = docs.where(hinted).select(
        F.struct(*columns).alias("row"), text.alias("text"), F.xxhash64(text).alias("row_key")
    )
    entities = write_table(_entities(marked).distinct(), "entities")
    known = entities.join(distinct_surrogates(entities, key), ["kind", "value"])
    by_row = known.groupBy("row_key").agg(
        F.collect_list(F.concat_ws("\x1f", "kind", "value", "surrogate")).alias("table")
    )

    @F.pandas_udf("struct<text:string,n:int>")
    def rewritten(text: pd.Series, table: pd.Series) -> pd.DataFrame:
        out = []
        for whole, rows in zip(text, table):
            if rows is None:
                out.append((whole, 0))
                continue
            known = {tuple(r[:2]): r[2] for r in (row.split("\x1f") for row in rows)}
            parts, at, entities = [], 0, find_entities(whole)
            for start, end, kind in entities:
                found = whole[start:end]
                new = " ".join(known[part].split()[0] for part in name_parts(kind, canonical(kind, found)))
                parts += [whole[at:start], in_form_of(kind, found, new)]
                at = end
            out.append(("".join([*parts, whole[at:]]), len(entities)))
        return pd.DataFrame(out, columns=["text", "n"])

    changed = marked.join(by_row, "row_key", "left").withColumn("new", rewritten("text", "table"))
    own = [F.col("new.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns]
    return plain.unionByName(changed.select(*own, F.col("new.n").alias(count_col)))
