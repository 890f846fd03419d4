"""Removing near-duplicate lines from a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.components import connected_components
from textlens.llm.storage import stored


BLANKS = " \t\r\v\f"

# Runs of five characters, in an encoding with four bytes for each.
CHARACTER, RUN = 4, 5 * 4

# Parts of a line's shingles, each with a band and a sketch.
PARTS = 10

# Lines sharing a band up to which each is compared with every other by its sketch.
SMALL_GROUP = 64

# Lines around one head up to which each meets every other. That many sketches take
# about as long to compare as the shingles of one line to shuffle.
MET_DIRECTLY = 2500


def trimmed(line: Column) -> Column:
    """A line without outer blanks, the carriage return of a CR LF line end included."""
    return F.trim(line, F.lit(BLANKS))


def plain_lines(text: Column) -> Column:
    """A text's lines as they are compared: in lower case, without outer blanks."""
    return F.transform(F.split(F.lower(text), "\n"), trimmed)


def run_starts(code: Column) -> Column:
    """Where each run of five characters of an encoded line starts; null for shorter lines."""
    return F.when(F.octet_length(code) >= RUN, F.sequence(F.lit(1), F.octet_length(code) - RUN + 1, F.lit(CHARACTER)))


def run_hash(code: Column, start: Column) -> Column:
    return F.xxhash64(F.substring(code, start, F.lit(RUN)))


def character_shingles(line: Column) -> Column:
    """Hashes of every run of five characters in a line.

    A shorter line has none, so only equal lines are its duplicates.
    """
    hashes = lambda code: F.transform(F.coalesce(run_starts(code), F.array().cast("array<int>")), lambda start: run_hash(code, start))
    return F.transform(F.array(F.encode(line, "UTF-32")), hashes)[0]


def line_signatures(lines: DataFrame, parts: int = PARTS, rows: int = 4) -> DataFrame:
    """One row per different line: ``id, copies, doc_id, at, bands, s0, s1, ...``.

    ``doc_id`` and ``at`` say where the line first occurs. Its shingles fall into
    ten parts by their hash. Each part gives a MinHash band, its least hash in each
    of four random orders, and a sketch of 64 bits that marks the hashes it holds.
    An order agrees for two lines with the probability of their similarity, so a
    pair at 0.8 shares one of the ten bands with a probability of about 0.995. Equal
    lines are first aggregated to one, which leaves each line whole in one task, so
    shingles are not shuffled.
    Lines too short for a shingle have no band.
    """
    once = lines.groupBy("id").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("first"), F.min("line").alias("line"))
    line = ["id", "copies", "doc_id", "at"]
    encoded = once.select("id", "copies", "first.*", F.encode("line", "UTF-32").alias("code"))
    hashed = encoded.select(*line, "code", F.explode_outer(run_starts(F.col("code"))).alias("start"))
    hashed = hashed.select(*line, F.when(F.col("start").isNotNull(), run_hash(F.col("code"), F.col("start"))).alias("hash"))
    # Flipping the bits of a random mask reorders the hashes.
    least = [F.min(F.col("hash").bitwiseXOR(F.xxhash64(F.lit(k)))).alias(f"m{k}") for k in range(rows)]
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("hash", 40).cast("int"))
    signed = hashed.groupBy(*line, F.pmod("hash", F.lit(parts)).alias("part")).agg(F.bit_or(mark).alias("marks"), *least)
    band = F.when(F.col("part").isNotNull(), F.xxhash64("part", *[f"m{k}" for k in range(rows)]))
    sketch = [F.coalesce(F.max(F.when(F.col("part") == k, F.col("marks"))), F.lit(0).cast("long")).alias(f"s{k}") for k in range(parts)]
    bands = F.array(*[F.max(F.when(F.col("part") == k, band)) for k in range(parts)])
    return signed.groupBy(*line).agg(F.array_compact(bands).alias("bands"), *sketch)


def near_lines(documents: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between different lines whose sets of character shingles have
    a Jaccard similarity of at least ``similarity``.

    Lines that share a band with few others meet each of them, and sketches rule
    out most pairs within that join (see :func:`sketched_pairs`). In a larger group,
    lines are first compared with the most frequent one, so many copies around one
    line cost one comparison each; those that differ from it are then compared with
    the lines that share some of the difference (see :func:`sharing_differences`).
    Only lines that are compared are fetched from their documents.
    """
    banded = signatures.select("id", F.explode("bands").alias("band"))
    members = stored(banded.join(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"))
    pairs = stored(sketched_pairs(members.where(F.col("size") <= SMALL_GROUP), signatures, similarity))
    large = members.where(F.col("size") > SMALL_GROUP).select("band", "id")
    heads = large.join(signatures.select("id", "copies"), "id").groupBy("band").agg(F.max(F.struct("copies", "id"))["id"].alias("head"))
    around = stored(large.join(heads, "band").where(F.col("id") != F.col("head")).select("id", "head").distinct())
    compared = pairs.select("a").union(pairs.select("b")).union(around.select("id")).union(around.select("head")).toDF("id").distinct()

    places = signatures.select("id", "doc_id", "at").join(compared, "id").groupBy("doc_id").agg(F.collect_list(F.struct("id", "at")).alias("places"))
    fetched = documents.select("doc_id", plain_lines(F.col("text")).alias("lines")).join(stored(places), "doc_id")
    fetched = fetched.select(F.inline(F.transform("places", lambda place: F.struct(place["id"].alias("id"), F.get("lines", place["at"]).alias("line")))))
    fetched = stored(fetched)

    tried = stored(_compared(around.toDF("a", "b"), fetched, similarity))
    rest = _compared(sharing_differences(tried, similarity), fetched, similarity)
    return tried.union(rest).where("similar").select("a", "b").union(linked_pairs(pairs, fetched, similarity))


def sketched_pairs(members: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of lines in the same ``band`` that may be similar by their sketches.

    The share of bits set in a sketch tells how many shingles a line has, and that
    in two sketches together how many the pair has, which gives the similarity to
    about 0.02. Pairs estimated more than 0.1 too low are left out. Nearly full
    sketches tell too little, so pairs of very long lines always stay. For groups of
    bounded size only.
    """
    sketch, bits = [f"s{k}" for k in range(PARTS)], 64 * PARTS
    filled = lambda marks: sum(map(F.bit_count, marks[1:]), F.bit_count(marks[0]))
    held = lambda count: -F.log(1 - F.least(count, F.lit(bits - 1)) / bits)
    sketched = members.select("band", "id").join(signatures.select("id", *sketch, held(filled([F.col(name) for name in sketch])).alias("held")), "id")
    side = lambda name: sketched.select("band", F.col("id").alias(name), *[F.col(column).alias(f"{name}_{column}") for column in ("held", *sketch)])
    both = filled([F.col(f"a_{name}").bitwiseOR(F.col(f"b_{name}")) for name in sketch])
    likely = F.col("a_held") + F.col("b_held") >= (1 + similarity - 0.1) * held(both)
    return side("a").join(side("b"), "band").where((F.col("a") < F.col("b")) & (likely | (both > 0.94 * bits))).select("a", "b").distinct()


def linked_pairs(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join the same lines as all similar pairs do.

    Each line is first compared with its smallest partner. Pairs whose lines are
    both similar to the same one, or one to the other, are joined by that already;
    the others are compared next.
    """
    first = pairs.groupBy("b").agg(F.min("a").alias("a"))
    links = stored(_compared(first, lines, similarity).where("similar").select("a", "b"))
    root = lambda name: links.select(F.col("b").alias(name), F.col("a").alias(f"{name}_root"))
    rest = pairs.join(root("a"), "a", "left").join(root("b"), "b", "left").where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b"))
    rest = rest.join(first, ["a", "b"], "left_anti").select("a", "b")
    return links.union(_compared(rest, lines, similarity).where("similar").select("a", "b"))


def _compared(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``a, b, similar, size, difference``: the pairs by their sets of shingles.

    ``size`` is that of a's set; ``difference`` has what only one of the sets
    holds, a's part first. Pairs move with their lines, which take an eighth of
    the room of the sets. The sets leave a generator, past which no filter moves, so
    that each is computed once for all that is asked of it.
    """
    side = lambda name: lines.select(F.col("id").alias(name), F.col("line").alias(f"{name}_line"))
    sets = F.struct(*[F.array_distinct(character_shingles(F.col(f"{name}_line"))).alias(f"{name}_set") for name in ("a", "b")])
    found = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.inline_outer(F.array(sets)))
    shared, size, other = F.size(F.array_intersect("a_set", "b_set")), F.size("a_set"), F.size("b_set")
    similar = (1 + similarity) * shared + 1e-9 >= similarity * (size + other)
    added, removed = (F.sort_array(F.array_except(f"{x}_set", f"{y}_set")) for x, y in ("ab", "ba"))
    return found.select("a", "b", similar.alias("similar"), size.alias("size"), F.concat(added, removed).alias("difference"))


def sharing_differences(tried: DataFrame, similarity: float, met_directly: int = MET_DIRECTLY) -> DataFrame:
    """Candidates ``a, b`` among lines compared with the same head ``b`` of ``tried``,
    for every ``a`` that is not similar to the head. No similar pair is missed.

    Lines x and y differ in as many shingles as their differences from the head
    do. If x is not similar to the head but to y, the two differences overlap:
    in over (1 - c) / 2 of y's, where c is the share (1 - s) / (1 + s) of their
    total size in which similar lines may differ; and either lacks at most
    (1 - s) / s of its line's size. So, in one order for all, the first few
    shingles of both differences share one, by which the lines meet. Shingles
    that the head lacks come first, as few lines have them.

    A pair counts where enough of both differences is left to reach that overlap,
    which drops most repeats of it. A sketch keeps the parity of the differences in 256 or 512 bits. Two sketches never
    differ in more bits than the lines in shingles, which rules out most pairs
    within the join. Around a head with at most ``met_directly`` lines, sketches
    alone decide, so a line moves once and not once for each of those shingles.
    """
    c, slack = (1 - similarity) / (1 + similarity), 1e-9
    differing = F.size("difference")
    lacking = F.floor((1 - similarity) / similarity * F.col("size") + slack) + 1
    overlap = differing - F.floor(F.greatest((1 - c) / 2 * differing - slack, F.lit(0.0)))
    flipped = lambda bits, hash: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(hash, 3), F.lit(64)).cast("int")))
    parity = lambda lane, lanes: F.aggregate(F.filter("difference", lambda hash: hash.bitwiseAND(lanes - 1) == lane), F.lit(0).cast("long"), flipped)

    def sketched(rows: DataFrame, name: str, lanes: int, *more: Column) -> DataFrame:
        sketch = [parity(lane, lanes).alias(f"{name}{lane}") for lane in range(lanes)]
        return rows.select(F.col("b").alias("head"), F.col("a").alias(name), F.col("size").alias(f"{name}_size"), differing.alias(f"{name}_differing"), *sketch, *more)

    def postings(rows: DataFrame, name: str, first: Column) -> DataFrame:
        rows = sketched(rows, name, 4, F.slice("difference", 1, first.cast("int")).alias("first"))
        rows = rows.select("*", F.posexplode("first").alias("at", "shared")).drop("first")
        return rows.withColumn(f"{name}_left", F.col(f"{name}_differing") - F.col("at")).drop("at")

    allowed = c * (F.col("a_size") + F.col("b_size")) + slack

    def near_enough(lanes: int) -> Column:
        bits = [F.bit_count(F.col(f"a{lane}").bitwiseXOR(F.col(f"b{lane}"))) for lane in range(lanes)]
        return (F.col("a") != F.col("b")) & (sum(bits[1:], bits[0]) <= allowed)

    several = tried.groupBy("b").agg(F.count("*").alias("members"), F.bool_and("similar").alias("all")).where("members > 1 AND NOT all")
    few, many = (tried.join(several.where(size).select("b"), "b", "left_semi") for size in (F.col("members") <= met_directly, F.col("members") > met_directly))

    direct = sketched(few.where("NOT similar"), "a", 8).join(sketched(few, "b", 8), "head").where(near_enough(8))
    enough = 2 * F.least("a_left", "b_left") >= F.col("a_differing") + F.col("b_differing") - allowed
    shared = postings(many.where("NOT similar"), "a", lacking).join(postings(many, "b", F.least(lacking, overlap)), ["head", "shared"]).where(near_enough(4) & enough)
    met = direct.select("a", "b").union(shared.select("a", "b"))
    return met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def without_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents with one line left of each group of near-duplicate lines.

    Needs ``doc_id`` (unique) and ``text``; other columns stay as they are. Of
    lines that are equal or linked by similarity over any number of steps, the
    first stays, by ``doc_id`` and then position. Blank lines stay, also ones of
    tabs or a carriage return, and such outer blanks make no line differ. Documents
    that lose every line with a word are left with their blank ones; null texts
    stay null.
    """
    lines = documents.select("doc_id", F.posexplode(plain_lines(F.col("text"))).alias("at", "line")).where("line <> ''").withColumn("id", F.xxhash64("line"))
    signatures = stored(line_signatures(lines))
    groups = connected_components(near_lines(documents, signatures, similarity))
    firsts = signatures.select("id", F.struct("doc_id", "at").alias("first")).join(groups, F.col("id") == F.col("node"), "left").groupBy(F.coalesce("component", "id")).agg(F.min("first").alias("first"))
    kept = stored(firsts.select("first.*").groupBy("doc_id").agg(F.collect_set("at").alias("_kept_lines")))

    blank = lambda line: trimmed(line) == ""
    left = F.filter(F.split("text", "\n"), lambda line, at: blank(line) | F.array_contains(F.coalesce("_kept_lines", F.array().cast("array<int>")), at))
    text = F.when(F.col("text").isNotNull(), F.array_join(left, "\n"))
    joined = documents.join(kept, "doc_id", "left")
    return joined.select(*[text.alias("text") if name == "text" else F.col(f"`{name}`") for name in documents.columns])
