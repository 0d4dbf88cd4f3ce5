"""Removing lines that repeat an earlier line up to a few edits, with built-in functions only.

Two lines are within k edits exactly if deleting up to k characters from each leaves the same
variant, with at most k different gaps between them (Bocek, Hunt and Stiller, 2007). Lines emit all
such variants as hashed keys, equal keys are joined, and the edit distance is verified on the text.

Two steps before that save work and lose nothing. Exact copies go on as their first occurrence. And
since k edits leave one of k + 1 segments of a line intact, a line that shares no segment with
another one has no neighbour and need not emit variants.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.text import evaluate_once
from hireloom.llm.tables import (
    checkpointed,
    fingerprint,
    join_by_id,
    deduplicate_by_id,
    pack_rows,
    salted_join,
    unpack_rows,
)
from hireloom.support.scratch import materialize
from hireloom.support.skew import use_all_cores

# Variants are hashed in blocks of this many characters, so that one costs a block and not a line.
BLOCK_CHARS = 32

_LINE_KEY_COLUMNS = ["doc_id", "line_no"]


def _trim_line(line: Column | str) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Hashes of a line's segments, such that any two lines within the bound have one in common.

    Segments are cut by the length of the shorter line. The first and last stay where they are;
    those between can be shifted by the edits before them.
    """
    utf8 = line.cast("binary")
    keys = []
    for missing in range(max_edits + 1):
        shorter = length - missing
        width = F.floor(shorter / (max_edits + 1)).cast("int")
        # Equal characters at either end are equal bytes too, and bytes are quicker to cut.
        segments = [
            (0, F.substring(utf8, 1, width)),
            (max_edits, F.substring(utf8, -width, width)),
        ]
        segments += [
            (number, F.substring(line, width * number + shift + 1, width))
            for number in range(1, max_edits)
            for shift in range(1 - max_edits, max_edits)
        ]
        keys += [
            F.xxhash64(shorter, F.lit(number), segment) for number, segment in segments
        ]
    return F.array_distinct(F.array(*keys))


def _find_candidate_lines(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """The place and ``line`` of the distinct lines that may have a neighbour."""
    segments = distinct.select(
        *_LINE_KEY_COLUMNS, F.explode("segments").alias("segment")
    )
    shared = materialize(segments.groupBy("segment").count().filter("count > 1"))
    wanted = materialize(
        salted_join(segments, shared, "segment", _LINE_KEY_COLUMNS, shared)
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("numbers"))
    )
    picked = evaluate_once(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "numbers",
            lambda n: F.struct(n.alias("line_no"), _trim_line(lines[n]).alias("line")),
        ),
    )
    return join_by_id(texts, wanted).select("doc_id", F.inline(picked))


def _delete_character(text: Column, index: Column) -> Column:
    return F.concat(F.left(text, index), F.substr(text, index + 2))


def _hash_last_deletion(shortened: DataFrame) -> DataFrame:
    """The ``key`` of each string with one more character deleted, at ``gap``; -1 deletes none.

    A key is the XOR of the hashes of the variant's numbered blocks. Blocks before the gap are those
    of the string, and blocks after it are those of the string without its first character, so two
    running XORs serve all variants and only the block with the gap is hashed anew.
    """

    def blocks(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)

    def block_hash(block: Column) -> Column:
        return F.when(block.isNull(), 0).otherwise(F.xxhash64("block_no", block))

    rest = F.col("rest")
    own = F.col("own")
    shifted = F.col("shifted")
    from_second = F.substr(rest, F.lit(2))
    both = F.arrays_zip(blocks(rest).alias("own"), blocks(from_second).alias("shifted"))
    string = Window.partitionBy(*_LINE_KEY_COLUMNS, "gaps").orderBy("block_no")
    so_far = string.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = string.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own_xor = F.bit_xor(block_hash(own))
    shifted_xor = F.bit_xor(block_hash(shifted))
    before = own_xor.over(so_far).bitwiseXOR(block_hash(own))
    after = shifted_xor.over(whole).bitwiseXOR(shifted_xor.over(so_far))

    offset = F.col("offset")
    lowest = F.when((F.col("block_no") == 0) & (F.size("gaps") == 0), -1).otherwise(0)
    changed = F.xxhash64("block_no", _delete_character(F.col("reach"), offset))
    key = F.when(offset < 0, F.col("unchanged")).otherwise(
        F.col("around").bitwiseXOR(changed)
    )
    return (
        shortened.select(
            *_LINE_KEY_COLUMNS, "gaps", F.posexplode(both).alias("block_no", "block")
        )
        .select(*_LINE_KEY_COLUMNS, "gaps", "block_no", "block.*")
        .withColumns(
            {"around": before.bitwiseXOR(after), "unchanged": own_xor.over(whole)}
        )
        .filter(shifted.isNotNull())
        .withColumn("reach", F.concat(F.left(own, F.lit(1)), shifted))
        .withColumn("offset", F.explode(F.sequence(lowest, F.length(shifted) - 1)))
        .withColumns({"key": key, "gap": F.col("block_no") * BLOCK_CHARS + offset})
        .filter(F.col("gap") >= F.coalesce(F.array_max("gaps"), F.lit(-1)))
        .select("key", *_LINE_KEY_COLUMNS, "gaps", "gap")
    )


def _find_shared_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """The variants that occur more than once, each with its sorted ``gaps``.

    A gap is the number of characters of the variant before a deleted one. The lines are distinct,
    so those with one variant are bounded by its length and the alphabet, not by the corpus.
    """
    # The line end is never deleted; it keeps the last block of every variant from being empty.
    rounds = [
        lines.repartition(*_LINE_KEY_COLUMNS).select(
            *_LINE_KEY_COLUMNS,
            F.concat("line", F.lit("\n")).alias("rest"),
            F.array().cast("array<int>").alias("gaps"),
        )
    ]
    for _ in range(max_edits - 1):
        gaps = F.sequence(F.zeroifnull(F.array_max("gaps")), F.length("rest") - 1)
        rounds.append(
            rounds[-1]
            .withColumn("gap", F.explode(gaps))
            .filter(F.col("gap") < F.length("rest") - 1)
            .select(
                *_LINE_KEY_COLUMNS,
                _delete_character(F.col("rest"), F.col("gap")).alias("rest"),
                F.array_append("gaps", F.col("gap")).alias("gaps"),
            )
        )
    gaps = F.array_remove(F.array_append("gaps", F.col("gap")), -1)
    return (
        _hash_last_deletion(reduce(DataFrame.union, rounds))
        .withColumn("count", F.count("*").over(Window.partitionBy("key")))
        .filter("count > 1")
        .select("key", F.struct(*_LINE_KEY_COLUMNS).alias("place"), gaps.alias("gaps"))
    )


def _join_variants(variants: DataFrame, max_edits: int) -> DataFrame:
    """Pair lines with the ``earliest`` line that a variant puts within the bound.

    A gap that both lines have is one substitution, and any other gap one insertion. Variants are
    filed under each subset of their gaps and reduced to the earliest line per number of gaps, so
    each meets at most ``max_edits + 1`` rows. The lines can differ only between ``first_gap`` and
    ``last_gap`` of a variant that is ``deleted`` characters shorter than the later line.
    """
    subsets = [
        F.array_compact(
            F.array(*(F.get("gaps", index) for index in chosen)).cast("array<int>")
        )
        for size in range(max_edits + 1)
        for chosen in combinations(range(max_edits), size)
    ]
    filed = variants.withColumn(
        "common", F.explode(F.array_distinct(F.array(*subsets)))
    )
    firsts = filed.groupBy("key", "common", F.size("gaps").alias("first_deleted")).agg(
        F.min(F.struct("place", "gaps")).alias("first")
    )
    gaps = F.concat("gaps", "first.gaps")
    alignment = F.struct(
        F.zeroifnull(F.array_min(gaps)).alias("first_gap"),
        F.zeroifnull(F.array_max(gaps)).alias("last_gap"),
        F.size("gaps").alias("deleted"),
    )
    return (
        filed.join(firsts, ["key", "common"])
        .filter(F.col("first.place") < F.col("place"))
        .filter(F.size("gaps") + F.col("first_deleted") - F.size("common") <= max_edits)
        .groupBy("place", F.col("first.place").alias("earliest"))
        .agg(F.min(alignment).alias("alignment"))
        .select("place", "earliest", "alignment.*")
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """The places whose line really is within the bound of its partner.

    Both ends are compared for equality, since the edit distance of long lines is slow to compute.
    """
    texts = lines.select(F.struct(*_LINE_KEY_COLUMNS), "line")
    head = F.col("first_gap")
    tail = F.length("line") - F.col("deleted") - F.col("last_gap")

    def middle(name: str) -> Column:
        return F.substr(name, head + 1, F.length(name) - head - tail)

    return (
        pairs.join(texts.toDF("place", "line"), "place")
        .join(texts.toDF("earliest", "partner"), "earliest")
        .filter(F.left("line", head) == F.left("partner", head))
        .filter(F.right("line", tail) == F.right("partner", tail))
        .filter(F.levenshtein(middle("line"), middle("partner"), max_edits) >= 0)
        .select("place.*")
    )


@checkpointed
def _find_repeated_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Per ``doc_id`` the numbers of its ``repeated`` lines, counted from 0."""
    texts = docs.select("doc_id", "text").dropna()
    line, length = F.col("line"), F.col("length")
    measured = F.transform(
        F.transform(F.split("text", "\n"), _trim_line),
        lambda text, n: F.struct(
            n.alias("line_no"), text.alias("line"), F.length(text)
        ),
    )
    lines = materialize(
        use_all_cores(texts, "doc_id")
        .select("doc_id", F.inline(measured).alias("line_no", "line", "length"))
        .filter(length > 0)
        .select(
            *_LINE_KEY_COLUMNS,
            fingerprint(line).alias("content"),
            # Without segments a line meets only its exact copies.
            F.when(length >= min_chars, _segment_keys(line, length, max_edits)).alias(
                "segments"
            ),
        )
    )
    place = F.struct(*_LINE_KEY_COLUMNS)
    distinct = materialize(
        lines.groupBy("content").agg(
            F.min(place).alias("first"),
            F.count("*").alias("count"),
            F.first("segments").alias("segments"),
        )
    )
    copied = distinct.filter("count > 1").drop("segments")
    repeated = (
        salted_join(lines, copied, "content", _LINE_KEY_COLUMNS, copied)
        .filter(place > F.col("first"))
        .select(*_LINE_KEY_COLUMNS)
    )
    if max_edits:
        suspects = materialize(
            _find_candidate_lines(distinct.select("first.*", "segments"), texts)
        )
        pairs = _join_variants(
            materialize(_find_shared_variants(suspects, max_edits)), max_edits
        )
        repeated = repeated.union(_verify_pairs(pairs, suspects, max_edits))
    return repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias("repeated"))


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 20) -> DataFrame:
    """Remove from ``text`` each line within ``max_edits`` character edits of an earlier line.

    Earlier means a smaller ``doc_id``, or the same document and a line above; it is judged on the
    input, whether or not that line stays. Lines end at LF and are compared without the ASCII white
    space around them. Blank lines stay, and exact repeats of all others go, however short. Edits
    count only between lines of at least ``min_chars`` characters, since "Step 2" is no copy of
    "Step 1". Adds ``n_lines`` and ``n_removed``. A line of n characters has about
    ``n ** max_edits`` variants, so bounds above 1 suit only short lines.

    A null text stays null with no lines, and a text that loses all lines is empty. Texts and lines
    of any length count whole. Rows that share an id are one document, with the text that sorts
    last. Rows without an id pass unchanged and remove nothing. An empty table stays empty.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    docs = deduplicate_by_id(docs)
    text = F.col("row.text")
    repeated = F.col("repeated")
    all_lines = F.split(text, "\n")

    def remaining(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), repeated)
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    return unpack_rows(
        join_by_id(
            pack_rows(docs, "doc_id"),
            _find_repeated_lines(docs, max_edits, min_chars),
            "left",
        ),
        text=F.when(repeated.isNull(), text).otherwise(
            evaluate_once(all_lines, remaining)
        ),
        n_lines=F.zeroifnull(F.array_size(all_lines)).cast("long"),
        n_removed=F.zeroifnull(F.array_size(repeated)).cast("long"),
    )
