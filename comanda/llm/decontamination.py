"""Benchmark questions in a corpus, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into placeholders and
punctuation and case are dropped.  A run of capitalised words is one name; as a
name may begin a sentence, texts are read both with and without names there, and
once without any names, which finds copies that have other capitals.
Windows of five template words are joined by hash with those of the benchmark.  Where a question's windows line up, the words
behind its placeholders must be replaced the same way throughout, as they are
when someone fills a question with other values.  All of it is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.rows import numbered_rows
from comanda.session import stored

#: Words in a window.
WINDOW = 5

#: Share of a question's windows that a text must have.
SIMILARITY = 0.8

#: Units that count as such after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr day days week weeks month months year years "
    "hours minutes seconds miles meters metres feet inches pounds grams liters litres dollars euros cents percent"
).split()

# Marks of a name inside a sentence and of a capitalised word that begins one, and the
# spaces between such a mark's word and a further name.  No text needs these control characters.
_MARK, _START, _JOIN, _START_JOIN = "\x01", "\x04", "\x02", "\x05"
# Letters before a number stay, as in "x0"; no other template word ends with a digit.
_NUMBER, _NAME, _UNIT = "0", "1", "2"



def _is_slot(word: Column) -> Column:
    return word.rlike(f"[{_NUMBER}{_NAME}{_UNIT}]$")


def _marked(text: Column) -> Column:
    """The words of a text, one space apart, with marks on capitalised ones and on the spaces within a run of them."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    text = F.regexp_replace(text, " {2,}", " ")
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N},;] \p{Lu})\p{Ll}+", f"{_MARK}$0")
    text = F.regexp_replace(text, rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}{_MARK}]\p{{Lu}})\p{{Ll}}+", f"{_START}$0")
    text = F.regexp_replace(text, rf"({_MARK}\p{{L}}++) (?={_MARK})", f"$1{_JOIN}")
    text = F.regexp_replace(text, rf"({_START}\p{{L}}++) (?={_MARK})", f"$1{_START_JOIN}")
    return F.trim(F.regexp_replace(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}\s{_MARK}{_START}{_JOIN}{_START_JOIN}]++", ""), " {2,}", " "))


def _readings(text: Column) -> list[tuple[Column, Column]]:
    """Three readings of a marked text: words that begin sentences as names, as plain words, and no names at all.

    The last is the same whatever words have capitals.  Each comes with the numbers
    of the readings it stands for: a text without marks reads the same in all, and a
    reading equal to the one before it is null.
    """
    plain = F.replace(F.replace(text, F.lit(_START), F.lit("")), F.lit(_START_JOIN), F.lit(" "))
    bare = F.replace(F.replace(plain, F.lit(_MARK), F.lit("")), F.lit(_JOIN), F.lit(" "))
    begins, names = F.contains(text, F.lit(_START)), F.contains(text, F.lit(_MARK))

    def numbers(*of: int) -> Column:
        return F.array(*map(F.lit, of))

    return [
        (text, F.when(begins, numbers(0)).when(names, numbers(0, 1)).otherwise(numbers(0, 1, 2))),
        (F.when(begins, plain), F.when(names, numbers(1)).otherwise(numbers(1, 2))),
        (F.when(names, bare), numbers(2)),
    ]


def _windows(texts: DataFrame, may_match: Callable[[Column], Column] | None = None) -> DataFrame:
    """Each window of ``id`` and marked ``text``, in each reading.

    ``id``, ``reading``, ``at``, ``key`` (its hash), ``said`` (its words, still
    marked) and ``template``.  Only windows whose hash ``may_match`` accepts are
    returned: Spark compiles the steps from the template to that test into one loop
    over the words, and only accepted windows become rows.
    """
    read = F.array(*[F.struct(t.alias("text"), r.alias("readings")) for t, r in _readings(F.col("text"))])
    # The filter's lambda also ends Spark's compiled loop here: with the steps so far in it, the
    # loop over the words below would be too large for the JVM to turn into machine code.
    read = F.filter(read, lambda r: r["text"].isNotNull())
    texts = texts.select("id", F.explode_outer(read).alias("read")).select("id", "read.*")
    # Each pattern begins with a character that few words have, so most are passed over at once.
    template = F.regexp_replace("text", r"\p{N}\S*+", _NUMBER)
    template = F.regexp_replace(template, rf"[{_MARK}{_START}]\S++", _NAME)
    template = F.regexp_replace(F.lower(template), rf"{_NUMBER} ({'|'.join(UNITS)})\b", f"{_NUMBER} {_UNIT}")
    words = texts.select("id", "readings", F.split("text", " ").alias("said"), F.split(template, " ").alias("words"))

    def window(column: str) -> list[Column]:
        return [F.get(column, F.col("at") + i) for i in range(WINDOW)]

    key = F.xxhash64(*window("words"))
    # The outer form keeps Spark from also working out the words for a filter ahead of it.
    placed = words.select("id", "readings", "said", "words", F.posexplode_outer("words").alias("at", "word"))
    placed = placed.where(F.col("at") <= F.size("words") - WINDOW)
    return (placed.where(may_match(key)) if may_match else placed).select(
        "id", F.explode("readings").alias("reading"), "at", key.alias("key"), F.array(*window("said")).alias("said"), F.array(*window("words")).alias("template")
    )


def _unmarked(word: Column) -> Column:
    return F.translate(F.lower(word), f"{_JOIN}{_START_JOIN}{_MARK}{_START}", "  ")


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of the items that have two plain words or more.

    Beside the columns of :func:`_windows`, ``first`` is the place of the
    window's first word in the item, equal in all readings, and ``readings``
    lists those with a window there.  A word that begins a sentence is a name if
    the item has it capitalised inside a sentence too, or if no item has it in
    lower case; any other stays a plain word in ``template``.
    """
    items = benchmark.groupBy(F.col("item_id").alias("id")).agg(F.min("text").alias("text")).select("id", _marked(F.col("text")).alias("text"))
    each = items.select("id", F.explode(F.split("text", f"[ {_JOIN}{_START_JOIN}]")).alias("word"))
    word = F.lower(F.substring("word", 2, 1 << 30)).alias("word")
    begins = each.where(F.col("word").startswith(_START)).select("id", word).distinct()
    names = each.where(F.col("word").startswith(_MARK)).select("id", word).distinct()
    common = each.where(F.col("word") == F.lower("word")).select("word").distinct()
    plain = begins.join(names, ["id", "word"], "left_anti").join(common, "word", "left_semi").groupBy("id").agg(F.collect_set("word").alias("plain"))

    def settled(said: Column, template: Column) -> Column:
        opening = F.lower(F.regexp_extract(said, rf"^{_START}([^{_JOIN}{_START_JOIN}]*)", 1))
        # The full stop tells the word from a placeholder.
        return F.when(said.startswith(_START) & F.array_contains("plain", opening), F.concat(_unmarked(said), F.lit("."))).otherwise(template)

    before = Window.partitionBy("id", "reading").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    length = F.size(F.split(F.col("said")[0], f"[{_JOIN}{_START_JOIN}]"))
    return (
        _windows(items)
        .withColumn("first", F.coalesce(F.sum(length).over(before), F.lit(0)))
        .join(plain, "id", "left")
        .withColumn("template", F.zip_with("said", "template", settled))
        .withColumn("said", F.transform("said", _unmarked))
        .where(F.size(F.filter("template", lambda w: ~_is_slot(w))) >= 2)
        .withColumn("readings", F.collect_set("reading").over(Window.partitionBy("id", "first")))
        .withColumnRenamed("id", "item_id")
        .drop("plain")
    )


def _key_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that all hashes in ``keys`` pass and few others do.

    It only spares windows that no question has the join.  It looks hashes up
    in a table of bytes with 64 places or more for each; beyond 2**24 places
    the table stops growing and more hashes pass.
    """
    bits = min(max((64 * keys.count()).bit_length(), 12), 24)
    place = F.shiftrightunsigned("key", 64 - bits)
    table = bytearray(1 << bits)
    groups = keys.groupBy(F.shiftright(place, 6).alias("group")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - bits}) & 63))")))
    for group, places in groups.toLocalIterator():
        for i in range(64):
            table[64 * group + i] = places >> i & 1
    # Looked up as a query's result, so that the plan's text does not hold it.
    known = keys.sparkSession.createDataFrame([(table,)], "places binary").scalar()
    return lambda key: F.substring(known, F.shiftrightunsigned(key, 64 - bits).cast("int") + 1, F.lit(1)) == F.lit(b"\x01")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that texts contain, one row per text and item.

    ``id``, ``item_id``, ``similarity`` (share of the item's windows that the
    text has, 0.8 or more) and ``reworded`` (true if numbers, names or units
    differ).  Items whose windows hold fewer than two plain words each, or that
    are shorter than a window, cannot be found; null texts contain nothing.
    Rows that repeat an id are one text.
    """
    items = stored(_item_windows(benchmark), "contamination/items")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), _marked(F.col(text_column)).alias("text"))
    windows = _windows(texts, _key_filter(items.select("key").distinct()))
    # Word by word, not with a lambda: that would make Spark copy the whole text's words for each window.
    found = F.array(*[_unmarked(F.get("said", F.lit(i))) for i in range(WINDOW)])
    windows = windows.select("id", "reading", F.col("at").alias("place"), "key", found.alias("found"))
    every = range(len(_readings(F.lit(""))))
    sizes = items.groupBy("item_id").agg(*[F.count_if(F.col("reading") == r).alias(f"windows{r}") for r in every])
    words = F.zip_with(F.arrays_zip("said", "template"), "found", lambda a, b: F.struct(a["template"].alias("slot"), a["said"].alias("said"), b.alias("found")))
    # Word pairs behind placeholders; plain words are the same on both sides.
    pairs = F.filter(words, lambda p: _is_slot(p["slot"]))
    aligned = (
        windows.join(items, ["reading", "key"])
        .where(F.forall(words, lambda p: _is_slot(p["slot"]) | (p["said"] == p["found"])))
        .groupBy("id", "item_id", "reading", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set(F.struct("first", "readings")).alias("at"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: F.struct(p["slot"], p["said"]))))
    # A place found in one reading counts in all that have a window there; the best reading decides.
    share = lambda r: F.size(F.filter("found", lambda w: F.array_contains(w["readings"], r))) / F.nullif(F.col(f"windows{r}"), F.lit(0))
    return (
        aligned.where(consistent)
        .groupBy("id", "item_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("at"))).alias("found"),
            F.max(F.exists("pairs", lambda p: p["said"] != p["found"])).alias("reworded"),
        )
        .join(sizes, "item_id")
        .withColumn("similarity", F.greatest(*[share(r) for r in every]))
        .where(F.col("similarity") >= SIMILARITY)
        .select("id", "item_id", "similarity", "reworded")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; all columns unchanged."""
    rows, number = numbered_rows(docs)
    found = find_contamination(rows, benchmark, number, text_column).select(F.col("id").alias(number)).distinct()
    return rows.join(stored(found, "contamination/rows"), number, "left_anti").drop(number)
