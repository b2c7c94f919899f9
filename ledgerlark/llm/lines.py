"""Removal of lines that repeat earlier ones, exactly or but for a few words.

A line is cut into pieces: after each word whose hash has enough trailing zeros
for the line's length. Short lines fall into single words and longer ones into
about eight to sixteen pieces, so the edit bound grows with the line. An edited
word only changes its own piece, wherever it stands and whether words were
added or left out before it.

Near lines differ in at most two pieces, short ones in one word. So the lines,
or halves of them, become equal when one piece is deleted from each. The hashes
of all such variants are joined, the distance between the whole lines decides,
and the earliest line stays. Near lines have one of their longest pieces in
common. Most lines share none with any other one and are spared the variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.bitmaps import bit_is_set, bitmap_of
from ledgerlark.llm.tables import read_table, text_or_empty
from ledgerlark.session import new_run_folder

#: Only a line that repeats one word over and over has so many pieces; it has no near lines, just equal ones.
MOST_PIECES = 4096
#: Near lines lack at most this share of each other's words.
MOST_CHANGED = 0.25

#: Trailing zero bits that a word's hash needs to end a piece, by the number of words. Lines of nearly
#: the same length on either side of a power of two meet at the shorter one's.
ZERO_BITS = "array_distinct(transform(array(n_words, int(n_words * 0.9)), n -> greatest(0, length(bin(n)) - 4)))"

#: A line's pieces as text.
PIECE_TEXTS = """
    if(zero_bits = 0, filter(words, word -> word <> ''), filter(split(replace(array_join(transform(words,
        word -> if(xxhash64(word) & (shiftleft(1L, zero_bits) - 1) = 0, concat(word, '\n'), word)), ' '), '\n ', '\n'), '\n'),
        piece -> piece <> ''))
"""

#: Hashes of a line's pieces, with the number of words in the last ten bits.
PIECES = f"""
    transform({PIECE_TEXTS}, piece ->
        xxhash64(piece) & -1024L | least(length(piece) - length(replace(piece, ' ', '')) + 1, 1023L))
"""

#: A line's different pieces, the longest first, as they are the rarest; equally long ones by hash.
BY_LENGTH = f"""
    sort_array(array_distinct(transform({PIECE_TEXTS}, piece ->
        shiftleft(least(length(piece), 1023L), 53) | shiftrightunsigned(xxhash64(piece), 11))), false)
"""

#: Keys of which near lines share one. Each line has at most two pieces that the other lacks, so the first
#: piece that both have is among the first three of either. Of short lines, which lack one word at most, the first
#: three words that both have are among the first four of either.
KEYS = f"""
    array_distinct(flatten(transform(
        transform({ZERO_BITS}, zero_bits -> struct(zero_bits, slice({BY_LENGTH}, 1, 4) as longest)),
        s -> if(s.zero_bits = 0,
            array_append(transform(s.longest, word -> xxhash64(array_remove(s.longest, word))), xxhash64(slice(s.longest, 1, 3))),
            slice(s.longest, 1, 3)))))
"""


#: What to delete single pieces from: short lines as a whole, others by halves from either end, since one
#: half has no more than one of two changes. A piece more or less moves the middle, so halves come in two sizes.
SEGMENTS = f"""
    if(size(pieces) >= {MOST_PIECES}, array(), if(zero_bits = 0 or size(pieces) < 4, array(pieces), flatten(transform(
        array_distinct(array(size(pieces) div 2, (size(pieces) - 1) div 2)),
        n -> array(slice(pieces, 1, n), slice(reverse(pieces), 1, n))))))
"""


def n_words(pieces: str) -> str:
    """The number of words in an array of pieces."""
    return f"aggregate({pieces}, 0L, (n, piece) -> n + (piece & 1023))"


def running_hashes(moved: int) -> str:
    """For each number of pieces, the combined hash of that many, each ``moved`` places up."""
    placed = f"transform(segment, (piece, i) -> xxhash64(i - {moved}, piece))"
    return f"aggregate({placed}, array(0L), (all, piece) -> array_append(all, element_at(all, -1) ^ piece)) as x{moved}"


#: Hashes of each segment whole and without each of its pieces. Pieces before a cut keep their places and
#: those after it move up, so the running hashes give every variant at once.
VARIANTS = f"""
    array_distinct(flatten(transform(
        transform({SEGMENTS}, segment -> struct(size(segment) as n, {running_hashes(0)}, {running_hashes(1)})),
        s -> array_append(transform(sequence(0, s.n - 1), i -> s.x0[i] ^ s.x1[i + 1] ^ s.x1[s.n]), s.x0[s.n]))))
"""


def line_places(frame: DataFrame, least_words: int) -> DataFrame:
    """(id, line_no, words, a, b) of the lines to be compared; a and b together name their content."""
    split = "transform(split(text, '\n'), line -> split(trim(line), ' '))"
    lines = frame.where("id is not null").selectExpr("id", f"posexplode({split}) as (line_no, words)")
    names = "xxhash64(words) as a", "xxhash64('again', words) as b"
    return lines.where(F.size("words") >= least_words).selectExpr("*", *names)


def distinct_lines(places: DataFrame) -> DataFrame:
    """(a, b, first, places, keys): each content once, with its first place and its keys."""
    keys = places.selectExpr("*", "size(words) as n_words").selectExpr("id", "line_no", "a", "b", f"{KEYS} as keys")
    first = F.min(F.struct("id", "line_no")).alias("first")
    return keys.groupBy("a", "b").agg(first, F.count("*").alias("places"), F.first("keys").alias("keys"))


def sharing_a_key(lines: DataFrame) -> DataFrame:
    """(id, line_no) of the distinct ``lines`` that share a key with another one, as all near lines do."""
    keys = lines.selectExpr("first.*", "explode(keys) as key")
    return keys.selectExpr("id", "line_no", "count(*) over (partition by key) as lines").where("lines > 1").select("id", "line_no").distinct()


def lines_at(frame: DataFrame, wanted: DataFrame) -> DataFrame:
    """(first, zero_bits, pieces) of the lines that stand at the ``wanted`` places (id, line_no).

    Few lines are wanted, so a second scan tests each against a bitmap, and only
    those that pass are shuffled for the exact join.
    """
    lines = frame.selectExpr("id", "posexplode(split(text, '\n')) as (line_no, line)")
    bits = F.broadcast(bitmap_of(wanted, "id", "line_no"))
    # Inner joins: Spark would move an exact semi join before the bitmap's, and shuffle all lines.
    passed = lines.join(bits, bit_is_set("id", "line_no")).select("id", "line_no", "line")
    one = passed.join(wanted, ["id", "line_no"]).groupBy("id", "line_no").agg(F.min("line").alias("line"))
    words = one.selectExpr("struct(id, line_no) as first", "split(trim(line), ' ') as words")
    scales = words.selectExpr("*", "size(words) as n_words").selectExpr("*", f"explode({ZERO_BITS}) as zero_bits")
    return scales.selectExpr("first", "zero_bits", f"{PIECES} as pieces")


def near_the_earliest(meeting: DataFrame, lines: DataFrame) -> DataFrame:
    """(first) of the ``meeting`` lines that are near the earliest one with the same variant."""
    met = meeting.select("first", "zero_bits", "earliest").distinct()
    there = lines.selectExpr("first as earliest", "zero_bits", "pieces as others")
    pairs = met.join(lines, ["first", "zero_bits"]).join(there, ["earliest", "zero_bits"])
    # The distance between pieces, taken as letters, settles what equal hashes only suggest.
    letters = "array_join(transform({}, piece -> char(shiftright(piece, 10) & 127 | 128)), '')".format
    edits = f"levenshtein({letters('pieces')}, {letters('others')}, 2)"
    changed = [
        f"{n_words(f'array_except({mine}, {other})')} <= {MOST_CHANGED} * {n_words(mine)}"
        for mine, other in (("pieces", "others"), ("others", "pieces"))
    ]
    return pairs.where(" and ".join([f"{edits} >= 0", *changed])).select("first").distinct()


def near_any_earlier(lines: DataFrame) -> DataFrame:
    """(first) of the lines, given as (first, zero_bits, pieces), that are near any earlier one.

    Each line takes the form of every result of up to two changes: a piece is left
    out or stands for any piece. Two lines are near if they share a form and
    its changes, counting a piece that stands for any once, are two at most. So
    the earliest lines with none, one and two pieces left out settle each form,
    without comparing pairs. The rows grow with the square of a line's pieces.
    """
    hashes = lines.selectExpr("first", "zero_bits", "pieces as segment", "size(pieces) as n").selectExpr(
        "*", f"{MOST_CHANGED} * {n_words('segment')} as most", *map(running_hashes, range(3))
    )
    # Places of the changes; n means none. A change leaves out 1 piece or 0.
    changes = (
        hashes.selectExpr("*", "explode(sequence(0, n)) as i")
        .selectExpr("*", "explode(if(i < n, sequence(i + 1, n), array(n))) as j")
        .where("if(i < n, segment[i] & 1023, 0) + if(j < n, segment[j] & 1023, 0) <= most")
        .selectExpr("*", "array(x0, x1, x2) as x", "explode(if(i < n, array(0, 1), array(0))) as p")
        .selectExpr("*", "explode(if(j < n, array(0, 1), array(0))) as q")
    )
    form = """
        if(i = n, x0[n], x0[i] ^ x[p][i + 1] ^ x[p][j] ^ if(j = n, 0L, x[p + q][j + 1] ^ x[p + q][n])
            ^ if(p = 0, xxhash64(i, 'any'), 0L) ^ if(j < n and q = 0, xxhash64(j - p, 'any'), 0L))
    """
    forms = changes.selectExpr("first", "zero_bits", f"{form} as form", "p + q as left_out", "2 - int(i < n) - int(j < n) as spare")
    earliest = [
        f"min(if(left_out <= {most}, first, null)) over (partition by zero_bits, form) as earliest_{most}" for most in range(3)
    ]
    return forms.selectExpr("*", *earliest).where("array(earliest_0, earliest_1, earliest_2)[spare] < first").select("first").distinct()


def near_earlier_lines(lines: DataFrame, store: str) -> DataFrame:
    """(first) of the lines, given as (first, zero_bits, pieces), that are near an earlier one.

    Of lines with a common variant each meets the earliest first, however many
    there are. That settles nearly all. The rest meet all lines of their variants.
    """
    spark = lines.sparkSession
    variants = lines.selectExpr("first", "zero_bits", f"explode({VARIANTS}) as variant")
    by_variant = "over (partition by zero_bits, variant)"
    meeting = variants.selectExpr("*", f"min(first) {by_variant} as earliest", f"count(*) {by_variant} as n_lines")
    meeting.where("earliest < first").write.parquet(f"{store}/meeting")
    meeting = spark.read.parquet(f"{store}/meeting")
    near_the_earliest(meeting, lines).write.parquet(f"{store}/near")
    near = spark.read.parquet(f"{store}/near")
    # Short lines with a common variant are all near each other.
    unsettled = meeting.where("n_lines > 2 and zero_bits > 0").join(near, "first", "left_anti")
    bits = F.broadcast(bitmap_of(unsettled, "zero_bits", "variant"))
    crowd = variants.join(bits, bit_is_set("zero_bits", "variant")).select("first", "zero_bits").distinct()
    return near.union(near_any_earlier(lines.join(crowd, ["first", "zero_bits"]))).distinct()


def repeated_lines(frame: DataFrame, least_words: int, store: str) -> DataFrame:
    """(id, line_nos): per document, the numbers of the lines that earlier lines make needless."""
    spark, places = frame.sparkSession, line_places(frame, least_words)
    distinct_lines(places).write.parquet(f"{store}/lines")
    lines = spark.read.parquet(f"{store}/lines")
    lines_at(frame, sharing_a_key(lines)).write.parquet(f"{store}/pieces")
    near = near_earlier_lines(spark.read.parquet(f"{store}/pieces"), store).withColumn("near", F.lit(True))
    needless = lines.drop("keys").join(near, "first", "left").where("places > 1 or near")
    return (
        places.select("id", "line_no", "a", "b")
        .join(needless, ["a", "b"])
        .where("near or struct(id, line_no) > first")
        .groupBy("id")
        .agg(F.collect_set("line_no").alias("line_nos"))
    )


def drop_repeated_lines(frame: DataFrame, key: str = "doc_id", least_words: int = 5) -> DataFrame:
    """The rows of ``frame`` with needless lines cut from ``text``, and ``lines_removed``.

    Earlier means a smaller key, then a smaller line number. Words are what
    single spaces separate, and white space around a line doesn't count. The
    first of equal lines stays, and so do all lines of fewer than ``least_words``
    words (headings, list marks, closing brackets), exact repeats included.
    No row is removed: a document whose every line is needless keeps an empty
    text. Null texts read as empty. Rows that share a key are taken as copies of
    one document and treated alike; rows with a null key stay as they are.
    """
    texts = frame.withColumn("text", text_or_empty("text"))
    # Stored, since three joins read it, two of them at the same time.
    store = new_run_folder(frame.sparkSession, "repeated_lines")
    repeated_lines(texts.select(F.col(key).alias("id"), "text"), least_words, store).write.parquet(f"{store}/needless")
    needless = frame.sparkSession.read.parquet(f"{store}/needless")
    found = needless.select(F.col("id").alias("_id"), F.col("line_nos").alias("_line_nos"))
    kept = "array_join(filter(split(text, '\n'), (line, n) -> not array_contains(_line_nos, n)), '\n')"
    # Only texts that may lose lines are shuffled to meet the lines' numbers.
    bits, may_lose = F.broadcast(bitmap_of(needless, "id")), bit_is_set(f"`{key}`")
    unchanged = texts.join(bits, may_lose, "left_anti").withColumn("lines_removed", F.lit(0).cast("long"))
    cut = (
        texts.join(bits, may_lose, "left_semi")
        .join(found, F.col(key) == F.col("_id"), "left")
        .withColumn("text", F.expr(f"if(_line_nos is null, text, {kept})"))
        .withColumn("lines_removed", F.coalesce(F.size("_line_nos"), F.lit(0)).cast("long"))
        .drop("_id", "_line_nos")
    )
    return unchanged.unionByName(cut)


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its remaining text and the number of lines removed."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents)
