"""Replacing personal data by surrogates of the same type and format.

A detected value is replaced everywhere by the same surrogate, drawn from a keyed hash,
so texts keep who is who without saying who it is. Names are replaced word by word: "Mr John
Smith" and "Mr Smith" keep one surname, and where a text gives a name with its title, later
mentions without the title are replaced too. Digits stay digits, letters keep case
and script, addresses stay valid, and names keep their gender. All distinct values of
the corpus are checked together: two values never share a surrogate, and no surrogate
is a value that occurs. Where a corpus has more values of one format than the format has
surrogates, names get more syllables and other values more digits.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.llm.expressions import let
from procurelake.sources.staging import Stages

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MEN = ("Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don")
_WOMEN = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Doña")
_NAME = r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"
_MAN, _WOMAN = (rf"(?:{'|'.join(titles)})\.? " for titles in (_MEN, _WOMEN))

#: Patterns by type, in the order in which they are tried at the start of a word.
PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "secret": r"(?=\p{L}*\d)(?=\d*\p{L})[A-Za-z0-9]{32,64}(?![\p{L}\p{N}])|AKIA[0-9A-Z]{16}(?![\p{L}\p{N}])",
    "phone": r"(?<!\+)(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{2,5}(?:[ .-]?\d{2,5}){1,3}(?!\d)"
    r"|(?<!\+)\+\d{1,3}(?:[ .-]?\d{2,5}){2,5}(?!\d)|(?<!\d-)\d{3}-\d{3}-\d{4}(?!-?\d)",
    "number": r"(?<!\d\.)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)|(?<!\d-)\d{3}-\d{2}-\d{4}(?!-?\d)",
    "man": _MAN + _NAME,
    "woman": _WOMAN + _NAME,
}
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"

#: Endings of invented names by script and gender.
_ENDINGS = {"latin": {"man": ("o", "us", "an", "er"), "woman": ("a", "ia", "ina", "elle")}, "cyrillic": {"man": ("ов", "ин", "ев", "ский"), "woman": ("ова", "ина", "ева", "ская")}}
_SYLLABLES = {"latin": "ba da fe ga ka la ma ne no pe ra ri sa se ta vi".split(), "cyrillic": "ба да фе га ка ла ма не но пе ра ри са се та ви".split()}

#: Draws that keep a value's length. Later ones add a digit each time.
SAME_LENGTH = 8
#: Only IP addresses cannot grow; after so many draws hardly any of the 2**32 is free.
MOST_DRAWS = 256


def find_values(text: Column) -> Column:
    """All personal values in ``text``, from left to right.

    Names start with a title; everything else has a digit or an ``@``. Texts with
    neither are not searched, which changes no result.
    """
    titled = reduce(Column.__or__, (F.contains(text, F.lit(t)) for t in _MEN + _WOMEN))
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    return F.when(text.rlike("[0-9@]") | titled, found).otherwise(F.array().cast("array<string>"))


def kind_of(value: Column) -> Column:
    """The type of a value other than a name."""
    *names, kind = [k for k in PATTERNS if k not in ("man", "woman")]
    kind = F.lit(kind)
    for name in reversed(names):
        kind = F.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _draws(key: str, kind: Column, identity: Column, attempt: int) -> Column:
    """64 numbers from 0 to 65535 that depend on the key and the value."""
    seed = lambda part: F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(part), kind, identity, F.lit(str(attempt))), 256)
    digits = F.concat(*(seed(str(i)) for i in range(4)))
    return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.conv(F.substr(digits, 4 * i + 1, F.lit(4)), 16, 10).cast("int"))


def _pick(draws: Column, i: Column, letters: str) -> Column:
    return F.substr(F.lit(letters), F.get(draws, i % 64) % len(letters) + 1, F.lit(1))


def _same_shape(value: Column, draws: Column, more: int) -> Column:
    """Every digit and letter drawn anew, and ``more`` digits; case, script, spaces and signs stay."""
    letters = F.filter(F.split(value, ""), lambda c: c != "")
    # The n-th digit or letter takes the n-th draw, so one number written in two
    # formats keeps being one number.
    place = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
    alphabets = (
        (r"\d", "0123456789"),
        ("[a-z]", "abcdefghijklmnopqrstuvwxyz"),
        ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        (r"[\p{IsCyrillic}&&\p{Ll}]", "абвгдежзиклмнопрстуфхцчшэюя"),
        (r"[\p{IsCyrillic}&&\p{Lu}]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
        (r"[\p{IsGreek}&&\p{L}]", "αβγδεζηθικλμνξοπρστυφχψω"),
        (r"[\p{IsLatin}&&\p{Ll}]", "àáâäçèéêëìíîïñòóôöùúûü"),
        (r"[\p{IsLatin}&&\p{Lu}]", "ÀÁÂÄÇÈÉÊËÌÍÎÏÑÒÓÔÖÙÚÛÜ"),
        (r"\p{IsHan}", "天地人山水火木金土日月星風雨雪花"),
        (r"[\p{IsHiragana}\p{IsKatakana}]", "アイウエオカキクケコサシスセソタ"),
        (r"\p{IsHangul}", "가나다라마바사아자차카타파하"),
        (r"[\p{IsArabic}&&\p{L}]", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"),
        (r"[\p{IsHebrew}&&\p{L}]", "אבגדהוזחטיכלמנסעפצקרשת"),
        (r"[\p{L}\p{N}]", "abcdefghijklmnopqrstuvwxyz"),
    )

    hexadecimal = value.rlike("^([0-9a-f]+|[0-9A-F]+)$")

    def redraw(c: Column, i: Column) -> Column:
        out = c
        for pattern, alphabet in reversed(alphabets):
            out = F.when(c.rlike(pattern), _pick(draws, place(i), alphabet)).otherwise(out)
        six = F.when(c.rlike("[a-f]"), _pick(draws, place(i), "abcdef")).when(c.rlike("[A-F]"), _pick(draws, place(i), "ABCDEF"))
        return F.when(hexadecimal, F.coalesce(six, out)).otherwise(out)

    # A country's dialling code says no more than the text's language does.
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    drawn = F.array_join(F.transform(letters, redraw), "")
    return F.concat(code, F.substr(drawn, F.length(code) + 1, F.length(drawn)), *(_pick(draws, F.lit(63 - i), "0123456789") for i in range(more)))


def _address(value: Column, draws: Column, more: int) -> Column:
    """An IP address whose numbers have as many digits as before, or any if ``more``."""

    def octet(o: Column, i: Column) -> Column:
        drawn = F.get(draws, i)
        if more:
            return (drawn % 256).cast("string")
        return F.when(F.length(o) == 1, drawn % 10).when(F.length(o) == 2, 10 + drawn % 90).otherwise(100 + drawn % 156).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), octet), ".")


def _name(value: Column, kind: Column, draws: Column, more: int) -> Column:
    """An invented name in the script and with the gender of the old one.

    It has three syllables and an ending, and ``more`` syllables between them.
    """

    def word(script: str, gender: str) -> Column:
        table = F.array(*map(F.lit, _SYLLABLES[script]))
        endings = F.array(*map(F.lit, _ENDINGS[script][gender]))
        parts = [F.get(table, F.get(draws, F.lit(i if i < 3 else (i + 1) % 64)) % 16) for i in range(3 + more)]
        return F.initcap(F.concat(*parts, F.get(endings, F.get(draws, F.lit(3)) % 4)))

    full = lambda script: F.when(kind == "woman", word(script, "woman")).otherwise(word(script, "man"))
    return F.when(value.rlike(r"\p{IsCyrillic}"), full("cyrillic")).otherwise(full("latin"))


def surrogate(value: Column, kind: Column, identity: Column, attempt: int, key: str) -> Column:
    """The surrogate of the given attempt; later attempts choose from ever more."""
    more = max(0, attempt + 1 - SAME_LENGTH)

    def draw(draws: Column) -> Column:
        domain = F.regexp_extract(value, r"(\.[^.@]+)$", 1)
        mail = F.concat(_same_shape(F.substr(value, F.lit(1), F.length(value) - F.length(domain)), draws, more), domain)
        return (
            F.when(kind == "email", mail)
            .when(kind == "ip", _address(value, draws, more))
            .when(kind.isin("man", "woman"), _name(value, kind, draws, attempt))
            .otherwise(_same_shape(value, draws, more))
        )

    return let(_draws(key, kind, identity, attempt), draw)


def _identity(kind: Column, value: Column) -> Column:
    """What makes two spellings one value: case in addresses, punctuation in numbers."""
    return F.when(kind == "email", F.lower(value)).when(kind.isin("phone", "number"), F.regexp_replace(value, r"\D", "")).otherwise(value)


def surrogate_table(values: DataFrame, stages: Stages, key: str) -> DataFrame:
    """``value, kind, surrogate`` for distinct ``value, kind``; surrogates are distinct and new."""
    kind, value = F.col("kind"), F.col("value")
    known = stages.store(values.select("value", "kind", _identity(kind, value).alias("identity")))
    taken, done = known.select("kind", F.col("identity").alias("new")).distinct(), None
    for attempt in count():
        drawn = known.withColumn("surrogate", surrogate(value, kind, F.col("identity"), attempt, key))
        drawn = stages.store(drawn.withColumn("new", _identity(kind, F.col("surrogate"))))
        used = taken if done is None else taken.union(done.select("kind", "new"))
        # The first identity keeps a surrogate that several have drawn.
        owner = drawn.groupBy("kind", "new").agg(F.min("identity").alias("owner")).join(used.distinct(), ["kind", "new"], "left_anti")
        marked = stages.store(drawn.join(owner, ["kind", "new"], "left").withColumn("good", F.coalesce(F.col("owner") == F.col("identity"), F.lit(False))))
        # All spellings of an identity move on together.
        again = stages.store(marked.where("not good").select("kind", "identity").distinct())
        keep = stages.store(marked.join(again, ["kind", "identity"], "left_anti").select("value", "kind", "surrogate", "new"))
        done = keep if done is None else done.union(keep)
        if again.isEmpty():
            return done.select("value", "kind", "surrogate")
        if attempt == MOST_DRAWS:
            raise RuntimeError("the corpus has more IP addresses than there are surrogates for")
        known = stages.store(known.join(again, ["kind", "identity"], "left_semi").select("value", "kind", "identity"))


def _words(value: Column) -> Column:
    """What gets a surrogate of its own: each word of a name without its title, or the value."""
    title = F.regexp_extract(value, f"^(?:{_MAN}|{_WOMAN})", 0)
    gender = F.when(value.rlike(f"^{_MAN}"), "man").when(value.rlike(f"^{_WOMAN}"), "woman")
    named = F.transform(F.split(F.substr(value, F.length(title) + 1), " "), lambda w, i: F.struct(F.when(i == 0, title).otherwise(F.lit(" ")).alias("before"), w.alias("value"), gender.alias("gender")))
    return F.when(gender.isNotNull(), named).otherwise(F.array(F.struct(F.lit("").alias("before"), value.alias("value"), gender.alias("gender"))))


def _later_mentions(words: Column) -> Column:
    """What to look for, and what to put there, where the name of ``words`` has no title."""
    whole = lambda w, then="": F.concat(F.lit(r"(?<![\p{L}\p{N}])"), w, F.lit(then))
    end = r"(?![\p{L}\p{N}])"
    entry = lambda rank, find, new: F.struct(F.lit(rank).alias("rank"), find.alias("find"), new.alias("new"))
    first, last = words[0], F.element_at(words, -1)
    surname = entry(1, whole(last["value"], end), last["surrogate"])
    # A first name alone may be a common word; it counts before its surname.
    given = entry(0, F.concat(whole(first["value"], "(?= "), last["value"], F.lit(end + ")")), first["surrogate"])
    return F.when(first["gender"].isNull(), F.array().cast("array<struct<rank:int,find:string,new:string>>")).when(F.size(words) == 1, F.array(surname)).otherwise(F.array(given, surname))


def replace_personal_data(docs: DataFrame, key: str, stages: Stages, text: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced`` (int).

    ``n_replaced`` counts values, not the later mentions of a name without its title. The
    same ``key`` gives the same surrogates in every run. NULL texts stay NULL. Other columns,
    whatever their names, and repeated rows stay as they are; a column ``n_replaced`` is
    replaced. Texts of any length are searched whole.
    """
    docs = docs.drop("n_replaced")
    body = F.col(f"`{text}`")
    n_found = F.coalesce(F.size(find_values(body)), F.lit(0))
    dirty = docs.select(body.alias("text")).where(F.size(find_values(body)) > 0).distinct()
    dirty = stages.store(dirty.select(F.sha2("text", 256).alias("id"), find_values(F.col("text")).alias("found")))
    places = dirty.select("id", F.posexplode("found").alias("i", "value"))
    places = places.select("id", "i", F.posexplode(_words(F.col("value"))).alias("j", "word")).select("id", "i", "j", "word.*")
    values = places.select("value", "gender").distinct().select("value", F.coalesce("gender", kind_of(F.col("value"))).alias("kind"))
    table = surrogate_table(values, stages, key).withColumn("gender", F.when(F.col("kind").isin("man", "woman"), F.col("kind")))
    # A value without a surrogate must not take its text along or stay unnoticed.
    given = lambda name: F.coalesce(name, F.raise_error(F.lit("a personal value has no surrogate")))
    same = (places["value"] == table["value"]) & places["gender"].eqNullSafe(table["gender"])
    word = F.struct("j", "before", places["value"], places["gender"], given("surrogate").alias("surrogate"))
    drawn = places.join(table, same, "left").select("id", "i", word.alias("word")).repartition("id")
    drawn = drawn.groupBy("id", "i").agg(F.sort_array(F.collect_list("word")).alias("words"))
    new = F.array_join(F.transform("words", lambda w: F.concat(w["before"], w["surrogate"])), "").alias("new")
    drawn = drawn.select("id", F.struct("i", new).alias("new"), _later_mentions(F.col("words")).alias("names"))
    new = drawn.groupBy("id").agg(F.sort_array(F.collect_list("new"))["new"].alias("new"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("names")))).alias("names"))
    new = stages.store(new)

    untitled = lambda part: F.when(F.size("names") == 0, part).otherwise(F.aggregate("names", part, lambda t, n: F.regexp_replace(t, n["find"], n["new"])))
    mended = F.array_join(F.transform(F.split("text", ANY, -1), lambda part, i: F.concat(untitled(part), F.coalesce(F.get("new", i), F.lit("")))), "")
    clean = docs.where(n_found == 0).withColumn("n_replaced", F.lit(0))
    changed = docs.where(n_found > 0).select(F.struct("*").alias("row"), body.alias("text"), F.sha2(body, 256).alias("id")).join(new, "id", "left").withColumn("new", given("new"))
    changed = changed.select(*(mended.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns), F.size("new").alias("n_replaced"))
    return clean.union(changed)
