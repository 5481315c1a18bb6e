"""Fingerprints of documents as invertible Bloom lookup tables of their passages.

A passage is a line of the text; it becomes a 64-bit key whose lower bits check the rest.  A table has
blocks of four rows of cells; each key goes to one block and one cell of each row, where keys are
counted and XORed.  Tables of two versions subtract cell by cell, so common passages vanish, and
peeling cells that hold a single key recovers those that differ.  Where cells are left over, larger
tables are tried.  All of it is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS, WIDTH = 4, 8
KEYS_PER_BLOCK = 5
PEELING_ROUNDS = 6
# Tables of up to 16 times the first size are tried before keys are compared directly, which
# about one pair in a million needs.
GROWTH = (1, 2, 4, 16)

CHECK = (1 << 24) - 1
SAMPLE_PER_CHUNK = 16


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _check(key: Column) -> Column:
    return F.xxhash64(key.bitwiseAND(F.lit(~CHECK))).bitwiseAND(F.lit(CHECK))


def passage_keys(text: Column) -> Column:
    """The distinct keys of a text's passages; an empty text has none."""
    parts = F.filter(F.split(text, "\n"), lambda x: x != "")
    digests = F.transform(parts, lambda x: F.xxhash64(x).bitwiseAND(F.lit(~CHECK)))
    return F.transform(F.array_distinct(digests), lambda x: x.bitwiseOR(_check(x)))


def _places(key: Column) -> Column:
    """The cell of each row that a key goes to, counted over all rows of a block."""
    return F.array(*[(F.shiftrightunsigned(key, 24 + 3 * row).bitwiseAND(F.lit(WIDTH - 1))
                      + row * WIDTH).cast("int") for row in range(ROWS)])


def lookup_table(keys: Column) -> Column:
    """The cells (number of keys, XOR of keys) of one block, row after row."""
    placed = F.transform(keys, lambda k: F.struct(k.alias("key"), _places(k).alias("at")))
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("keys"))
    return _let(placed, lambda placed: F.transform(
        F.sequence(F.lit(0), F.lit(ROWS * WIDTH - 1)), lambda cell: F.aggregate(
            F.filter(placed, lambda k: F.array_contains(k["at"], cell)), empty, lambda all_, k: F.struct(
                (all_["n"] + 1).alias("n"), all_["keys"].bitwiseXOR(k["key"]).alias("keys")))))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["keys"].bitwiseXOR(y["keys"]).alias("keys")))


def peel(cells: Column) -> Column:
    """(cells left, keys found) of a difference; the keys are complete when all cells are empty."""
    def step(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.filter(state["cells"], lambda x: (F.abs(x["n"]) == 1)
                                         & (_check(x["keys"]) == x["keys"].bitwiseAND(F.lit(CHECK)))))
        pure = F.transform(pure, lambda x: F.struct(x["n"].alias("n"), x["keys"].alias("key"),
                                                    _places(x["keys"]).alias("at")))

        def without(pure: Column) -> Column:
            def remove(cell: Column, at: Column) -> Column:
                return F.aggregate(
                    F.filter(pure, lambda p: F.array_contains(p["at"], at)), cell, lambda c, p: F.struct(
                        (c["n"] - p["n"]).alias("n"), c["keys"].bitwiseXOR(p["key"]).alias("keys")))

            return F.when(F.size(pure) == 0, state).otherwise(F.struct(
                F.transform(state["cells"], remove).alias("cells"),
                F.concat(state["found"], F.transform(pure, lambda p: p["key"])).alias("found")))

        return _let(pure, without)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)), start, step)


def difference(a: Column, b: Column) -> Column:
    """The number of keys that only one of two versions has, from their tables."""
    def attempt(growth: Column) -> Column:
        blocks = (F.ceil((F.size(a) + F.size(b)) / (2 * KEYS_PER_BLOCK)) * growth).cast("int")

        def within(blocks: Column) -> Column:
            def decode(block: Column) -> Column:
                own = lambda keys: F.filter(keys, lambda k: F.shiftrightunsigned(k, 36) % blocks == block)
                cells = subtract(_let(own(a), lookup_table), _let(own(b), lookup_table))
                return _let(peel(cells), lambda x: F.when(
                    F.forall(x["cells"], lambda c: (c["n"] == 0) & (c["keys"] == 0)), F.size(x["found"])))

            return F.aggregate(F.sequence(F.lit(0), blocks - 1), F.lit(0),
                               lambda total, block: F.when(total.isNotNull(), total + decode(block)))

        return F.when(blocks > 0, _let(blocks, within)).otherwise(0)

    tried = F.aggregate(F.array(*map(F.lit, GROWTH)), F.lit(None).cast("int"),
                        lambda found, growth: F.coalesce(found, attempt(growth)))
    return F.coalesce(tried, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))


def likeness(a: Column, b: Column) -> Column:
    """Common passages as a share of all passages of two versions; 1 if neither has any."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(
        _let(difference(a, b), lambda apart: (total - apart) / (total + apart)))


def fingerprint(keys: Column) -> Column:
    """A table of one block in text: the count and XORed keys of each cell in hexadecimal."""
    return F.array_join(F.transform(lookup_table(keys), lambda x: F.when(x["n"] == 0, "").otherwise(
        F.concat(F.hex(x["n"]), F.lit(":"), F.hex(x["keys"])))), ",")


def with_previous(rows: DataFrame, id_col: str, value: Column, name: str) -> DataFrame:
    """Add the value of the row with the next smaller id; the smallest id gets that of the largest.

    Ids are cut into chunks at ids drawn from the table, so a chunk lacks only its predecessor, which
    is the id at the cut and is sent to both sides.  Null ids come first.
    """
    spark = rows.sparkSession
    chunks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n, largest = rows.agg(F.count(id_col), F.max(id_col)).first()
    every = max(n // (SAMPLE_PER_CHUNK * chunks), 1)  # so about as many ids are drawn at any size
    drawn = rows.select(id_col).filter(F.pmod(F.xxhash64(id_col), F.lit(every)) == 0).distinct()
    cuts = sorted(r[0] for r in drawn.collect())[SAMPLE_PER_CHUNK - 1::SAMPLE_PER_CHUNK]
    kind = rows.schema[id_col].dataType
    width = max(int(len(cuts) ** 0.5), 1)
    groups = [cuts[k:k + width] for k in range(0, len(cuts), width)]
    literal = lambda values: F.array(*[F.lit(x).cast(kind) for x in values])
    below = lambda values: F.size(F.filter(values, lambda x: x < F.col(id_col)))
    if groups:
        group = below(literal([g[0] for g in groups]))
        chunk = F.when(group == 0, 0).otherwise(
            (group - 1) * width + below(F.get(F.array(*map(literal, groups)), group - 1)))
    else:
        chunk = F.lit(0)
    # (chunk, whether the row is only there for its neighbour)
    place = lambda at, extra: F.struct(at.cast("int").alias("chunk"), F.lit(extra).alias("extra"))
    at_cut = F.col(id_col).isin(cuts) if cuts else F.lit(False)
    places = F.filter(F.array(
        place(chunk, False), F.when(at_cut, place(chunk + 1, True)),
        F.when(F.col(id_col).eqNullSafe(F.lit(largest).cast(kind)), place(F.lit(0), True))),
        lambda x: x.isNotNull())
    order = Window.partitionBy("_at.chunk").orderBy(F.desc("_at.extra"), F.asc_nulls_first(id_col))
    return (rows.withColumn("_at", F.explode(places)).withColumn(name, F.lag(value).over(order))
            .filter(~F.col("_at.extra")).drop("_at"))


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its fingerprint, that of an edited version, and how alike they are.

    In the edited version the last third of the characters is replaced by the first as many of the
    next document, which is the one with the next smaller id (for the smallest, the largest).  A null
    text is empty.  With repeated ids, the order among them is open.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"))
    rows = with_previous(texts, id_col, F.col("_text"), "_next")
    n = F.length("_text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("_text", F.lit(1), n - third), F.substring("_next", F.lit(1), third))
    rows = rows.select(
        id_col, n.cast("long").alias("n_chars"), edited.alias("_edited"),
        passage_keys(F.col("_text")).alias("_keys"), passage_keys(F.col("_next")).alias("_next_keys"))
    rows = rows.select("*", passage_keys(F.col("_edited")).alias("_edited_keys"))
    return rows.select(
        id_col, "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
        fingerprint(F.col("_keys")).alias("fingerprint"),
        fingerprint(F.col("_edited_keys")).alias("edited_fingerprint"),
        likeness(F.col("_keys"), F.col("_edited_keys")).alias("near_edited"),
        likeness(F.col("_keys"), F.col("_next_keys")).alias("near_next"))
