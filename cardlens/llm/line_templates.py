"""Drop boilerplate lines: templates that recur across otherwise different documents.

Lines are parsed by a tree of fixed depth: word count, then leading words, then what is left
once variable fields are generalised. Words with digits are always a variable field. In
lines of eight words or more either half may vary as a whole, so a name or a title in a
recurring line does not hide it; but then most lines with the same opening or closing words
must be of that template, or it is just a common turn of phrase. Everything is a DataFrame
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Unrelated documents that a template must recur in to be dropped.
MIN_DOCUMENTS = 10

#: Chance repeats get rarer with length: beyond ``SHORT`` fixed words, every ``WORDS_PER_DOCUMENT``
#: more make up for one document, down to two documents for lines of 50 words.
SHORT = 10
WORDS_PER_DOCUMENT = 5

#: Smallest shingle hashes that stand for a document when texts are compared.
SKETCH = 32

#: Of those, the first few look for documents to compare with.
PROBES = 8

#: Documents that share this part of their shingles or more are copies of one text.
SAME_TEXT = 0.4

#: Shorter lines are too common in plain prose to count as boilerplate.
MIN_WORDS = 3

#: Lines from this length on may have a variable half.
HALVES_FROM = 8

LEADING_WORDS = 2

#: Words at either end of a line that tell how common its turn of phrase is.
END_WORDS = 4

#: A template with a variable half has at least this part of the lines with the same end.
OWN_PHRASE = 0.5


def _document_key() -> Column:
    # Rows are matched by content, so null and repeated ids need no special case.
    return F.xxhash64("doc_id", "text")


def _templates(words: Column) -> Column:
    """Hashes of the templates that a line belongs to, given its generalised words."""
    n = F.size(words)
    half = F.ceil(n / 2).cast("int")
    head, tail = F.slice(words, 1, half), F.slice(words, half + 1, n)
    whole = F.xxhash64(n, words)
    halves = F.array(whole, F.xxhash64(n, F.lit("head"), head), F.xxhash64(n, F.slice(words, 1, LEADING_WORDS), F.lit("tail"), tail))
    # Nothing recurs in a line of variable fields alone, such as a row of numbers.
    fixed = F.exists(words, lambda w: w != "<*>")
    return F.when(fixed & (n >= HALVES_FROM), halves).when(fixed & (n >= MIN_WORDS), F.array(whole))


def _ends(words: Column) -> Column:
    """Hashes of the opening and the closing words of a line, whatever its length."""
    ends = F.array(F.xxhash64(F.lit("opening"), F.slice(words, 1, END_WORDS)), F.xxhash64(F.lit("closing"), F.slice(words, -END_WORDS, END_WORDS)))
    return F.when(F.size(words) >= END_WORDS, ends)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _sketch(text: Column) -> Column:
    """The smallest hashes of the text's shingles of three words."""
    shingles = lambda words: F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    # ``sort_array`` compares plain numbers; ``array_sort`` would call a function for each pair.
    return F.slice(F.sort_array(F.array_distinct(_once(F.split(text, r"\s+"), shingles))), 1, SKETCH)


def parsed_lines(docs: DataFrame) -> DataFrame:
    """Document key, ``copy`` (equal for equal texts), line number, number of fixed words, template
    hashes and hashes of both ends of every line; the first line of a document has its sketch. Lines that are too
    short have no templates or ends."""
    line = F.trim("line")
    # The search for a digit is much cheaper than the replacement, and few lines have one.
    general = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*+", "<*>")).otherwise(line)
    words = F.split(general, r"\s+")
    return (
        docs.filter(F.col("text").isNotNull())
        .select(_document_key().alias("document"), F.xxhash64("text").alias("copy"), _sketch(F.col("text")).alias("sketch"), F.split("text", "\n").alias("lines"))
        .select("document", "copy", "sketch", F.posexplode("lines").alias("line_no", "line"))
        .select("document", "copy", F.when(F.col("line_no") == 0, F.col("sketch")).alias("sketch"), "line_no", _once(words, lambda w: F.struct(F.size(F.array_remove(w, "<*>")).alias("words"), _templates(w).alias("templates"), _ends(w).alias("ends"))).alias("of"))
        .select("document", "copy", "sketch", "line_no", "of.*")
    )


def copy_groups(lines: DataFrame) -> DataFrame:
    """``copy`` and ``group`` of the texts that are near copies of another one.

    Each text is compared with the first text that has the same probe, for every probe, so
    the work grows with the number of texts and not with the square of a group's size.
    """
    texts = lines.filter(F.col("sketch").isNotNull()).select("copy", "sketch").dropDuplicates(["copy"])
    probes = texts.select("copy", F.explode(F.slice("sketch", 1, PROBES)).alias("probe"))
    first = probes.groupBy("probe").agg(F.min("copy").alias("group"), F.count("*").alias("n")).filter("n > 1").drop("n")
    pairs = probes.join(first, "probe").filter(F.col("copy") != F.col("group")).select("copy", "group").distinct()
    smallest = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    common = F.array_intersect("sketch", "other")
    shared = F.size(F.array_intersect(smallest, common))
    links = (
        pairs.join(texts, "copy")
        .join(texts.select(F.col("copy").alias("group"), F.col("sketch").alias("other")), "group")
        # The first condition follows from the second and is cheaper; most pairs fail it.
        .filter((F.size(common) >= SAME_TEXT * F.size("sketch")) & (shared >= SAME_TEXT * F.size(smallest)))
        .groupBy("copy")
        .agg(F.min("group").alias("group"))
    ).checkpoint()
    # The first text of a group is nearly always found at once; else it is a few links away.
    while True:
        onward = links.select(F.col("copy").alias("group"), F.col("group").alias("next"))
        further = links.join(onward, "group", "left")
        if further.filter(F.col("next").isNotNull()).isEmpty():
            return links
        links = further.select("copy", F.coalesce("next", "group").alias("group")).checkpoint()


def recurring(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Templates of at least ``min_documents`` unrelated documents, or fewer for long lines.

    Copies and near copies of a text count once, however many there are: they neither make
    their own lines boilerplate nor keep a line that recurs elsewhere.
    """
    # Ends are counted like templates; ``end`` names the one that a variable half is held against.
    none, usual = F.lit(None).cast("long"), F.lit(min_documents).cast("long")
    saved = F.floor(F.greatest(F.col("words") - SHORT, F.lit(0)) / WORDS_PER_DOCUMENT)
    fewer = F.greatest(usual - saved, F.least(usual, F.lit(2).cast("long")))
    counted = lambda template, end, needed: F.struct(template.alias("template"), end.alias("end"), needed.alias("needed"))
    template, end = (lambda i: F.get("templates", F.lit(i))), (lambda i: F.get("ends", F.lit(i)))
    each = F.array(
        F.when(F.size("templates") > 0, counted(template(0), none, fewer)),
        *(F.when(F.size("templates") > 1, counted(template(i + 1), end(i), usual)) for i in range(2)),
        *(F.when(F.size("ends") > 0, counted(none, end(i), usual)) for i in range(2)),
    )
    key = ["template", "end", "needed"]
    each = lines.select("copy", F.inline(each)).filter(F.col("needed").isNotNull()).withColumn("key", F.xxhash64(*key))
    frequent = each.groupBy(*key, "key").count().filter(F.col("count") >= F.col("needed")).drop("count").checkpoint()
    # Only hashes are shuffled with every line; what they stand for is joined to the few that are left.
    places = each.select("key", "copy").join(frequent.select("key"), "key", "left_semi").distinct()
    # Plain counts, rather than a distinct count, so that a template found in a third of all
    # documents is summed up before it is shuffled.
    found = (
        places.join(copy_groups(lines), "copy", "left")
        .groupBy("key", F.coalesce("group", "copy").alias("group"))
        .count()
        .groupBy("key")
        .agg(F.count("*").alias("documents"))
        .join(frequent, "key")
        .filter(F.col("documents") >= F.col("needed"))
    ).checkpoint()
    same_end = F.max(F.when(F.col("template").isNull(), F.col("documents"))).over(Window.partitionBy("end"))
    common = found.filter(F.col("end").isNotNull()).withColumn("same_end", same_end)
    variable = common.filter(F.col("template").isNotNull() & (F.col("documents") >= OWN_PHRASE * F.col("same_end")))
    return found.filter(F.col("end").isNull()).select("template").union(variable.select("template")).distinct()


def drop_boilerplate(docs: DataFrame, work_folder: str, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines of recurring templates, and ``dropped_lines`` (int).

    All columns are kept (but an older ``dropped_lines``); only ``text`` changes. Null and
    empty texts stay as they are. A document made of boilerplate alone keeps its text, so none is emptied. Repeated rows
    are treated alike. ``work_folder`` must be new and shared by the cluster; the parsed
    lines lie there, as hashes.
    """
    parsed_lines(docs).write.parquet(work_folder)
    lines = docs.sparkSession.read.parquet(work_folder)
    found = (
        lines.select("document", "line_no", F.explode("templates").alias("template"))
        .join(recurring(lines, min_documents), "template", "left_semi")
        .groupBy("document")
        .agg(F.collect_set("line_no").alias("_found"))
    )
    parts = F.split("text", "\n")
    filled = F.size(F.filter(parts, lambda line: F.trim(line) != ""))
    some = F.col("_found").isNotNull() & (F.size("_found") < filled)
    kept = lambda parts: F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_found")
    shorter = _once(parts, lambda parts: F.array_join(F.transform(kept(parts), lambda i: F.get(parts, i)), "\n"))
    columns = [F.when(some, shorter).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "dropped_lines"]
    return (
        docs.withColumn("_document", _document_key())
        .join(found.withColumnRenamed("document", "_document").hint("shuffle_hash"), "_document", "left")
        .select(*columns, F.when(some, F.size("_found")).otherwise(0).alias("dropped_lines"))
    )
