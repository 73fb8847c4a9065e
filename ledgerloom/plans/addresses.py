"""Address reconciliation: flatten the wide account extract, compare it with the
daily address master and emit the addresses that need updating.

Two comparison policies are provided:

* ``keyed`` (default): the state filter runs first, then one extract row per
  address reference (the first by record and slot) is compared with the first
  master line of that reference.  Missing master lines read as blank, so a new
  address is emitted; padding is ignored.
* ``relational``: every distinct extract address is compared with every
  distinct master version of the reference and emitted when some field pair is
  present on both sides and differs; values are compared exactly as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.functions.codes import EXCLUDED_STATE_ID, HOME_COUNTRY, STATE_CODES, map_code
from ledgerloom.functions.layout import Field, Layout, render_padded
from ledgerloom.functions.text import zero_pad
from ledgerloom.operators.components import connected_groups
from ledgerloom.operators.dedupe import keep_first
from ledgerloom.operators.reconcile import all_equal, match_merge, some_differs
from ledgerloom.operators.reshape import unpivot_slots
from ledgerloom.operators.sequence import number_rows, number_sorted, sort_fixed
from ledgerloom.plans import master as M
from ledgerloom.session import run_dir
from ledgerloom.sources.staging import staged_output
from ledgerloom.sources.tables import read_table, write_table
from ledgerloom.sources.text_files import line_numbers, read_lines, write_lines

SLOTS = 5
SLOT_FIELDS = ["custno", "town", "postcode", "state_id", "addref"]

EXTRACT_SCHEMA = StructType(
    [StructField("rec_no", LongType())]
    + [
        StructField(f"{name}{i}", LongType() if name == "addref" else StringType())
        for i in range(1, SLOTS + 1)
        for name in SLOT_FIELDS
    ]
)

FLAT_COLUMNS = ["rec_no", "slot", "custno", "town", "postcode", "state_id", "addref"]
UPDATE_COLUMNS = ["custno", "addref", "town", "state_code", "postcode", "country"]

# The flattened record of the original job: 200 characters, position 42 blank.
FLAT_LAYOUT = Layout(
    (
        Field("custno", 1, 11),
        Field("town", 12, 30),
        Field("postcode", 43, 5),
        Field("state_id", 48, 2),
        Field("addref", 50, 11),
    ),
    length=200,
)

# The update record: 200 characters, the town cut to 25.
UPDATE_LAYOUT = Layout(
    (
        Field("custno", 1, 11),
        Field("addref", 12, 11),
        Field("town", 23, 25),
        Field("state_code", 48, 3),
        Field("postcode", 51, 5),
        Field("country", 56, 10),
    ),
    length=200,
)

# Minimum widths of the padded (never cut) text forms.
FLAT_PADDED_WIDTHS = [("custno", 11), ("town", 30), ("postcode", 5), ("state_id", 2)]
UPDATE_PADDED_WIDTHS = [
    ("custno", 11), ("addref", 11), ("town", 25), ("state_code", 3), ("postcode", 5), ("country", 10),
]


def read_extract(spark: SparkSession, root: str) -> DataFrame:
    """The wide extract with its declared types (identifiers stay text)."""
    return read_table(spark, root, "acct_extract", schema=EXTRACT_SCHEMA)


def _text(c: str) -> Column:
    return F.coalesce(F.trim(F.col(c)), F.lit(""))


# ---------------------------------------------------------------- flattening


def flatten_slots(wide: DataFrame, keep: Sequence[str] = ("rec_no",)) -> DataFrame:
    """One row per record and occupied slot (custno not blank after trimming), with
    the record's columns ``keep``.

    Text is trimmed with NULL as ''; addref becomes the 11-digit text key, ''
    when missing.  An empty slot does not hide later ones."""
    slots = unpivot_slots(wide, SLOT_FIELDS, SLOTS, keep=list(keep))
    return slots.where(F.trim("custno") != "").select(
        *keep,
        "slot",
        _text("custno").alias("custno"),
        _text("town").alias("town"),
        _text("postcode").alias("postcode"),
        _text("state_id").alias("state_id"),
        F.coalesce(zero_pad("addref"), F.lit("")).alias("addref"),
    )


def flatten_slots_as_stored(wide: DataFrame) -> DataFrame:
    """Rows per slot whose custno is present and not exactly '' (all-space
    numbers are kept); values exactly as stored, addref as a number."""
    slots = unpivot_slots(wide, SLOT_FIELDS, SLOTS, keep=["rec_no"])
    return slots.where(F.col("custno") != "").select(*FLAT_COLUMNS)


def flat_lines(flat: DataFrame) -> DataFrame:
    """The 200-character positional record of each flattened row."""
    return flat.select("rec_no", "slot", FLAT_LAYOUT.render({c: F.col(c) for c in FLAT_LAYOUT.names}).alias("line"))


def flat_lines_padded(stored: DataFrame) -> DataFrame:
    """Padded lines of rows from :func:`flatten_slots_as_stored`: long values push
    later fields right; a missing addref prints as 11 spaces."""
    addref = F.coalesce(zero_pad("addref"), F.lit(" " * 11))
    line = F.concat(render_padded([(F.col(c), w) for c, w in FLAT_PADDED_WIDTHS]), addref)
    return stored.select("rec_no", "slot", line.alias("line"))


# ---------------------------------------------------------------- keyed policy


def recode_extract(flat: DataFrame) -> DataFrame:
    """Extract side of the keyed policy: drop excluded states, recode the state,
    then keep the first row per address reference by (rec_no, slot)."""
    kept = flat.where(~F.col("state_id").isin(EXCLUDED_STATE_ID, "")).select(
        "addref",
        "rec_no",
        "slot",
        "custno",
        "town",
        "postcode",
        "state_id",
        map_code("state_id", STATE_CODES, "").alias("state_code"),
        F.lit(HOME_COUNTRY).alias("country"),
    )
    return keep_first(kept, ["addref"], ["rec_no", "slot"])


def merge_with_master(extract_first: DataFrame, master_first: DataFrame) -> DataFrame:
    """Pair each first extract row with the first master line of its reference."""
    return merge_with_master_of(
        extract_first.select("addref", "custno", "town", "postcode", "state_code", "country"), master_first)


def same_as_master() -> Column:
    """Whether a match-merged row has the address that the master has."""
    return all_equal(
        [
            (F.col("town"), F.col("city")),
            (F.col("postcode"), F.col("zip")),
            (F.col("state_code"), F.col("statex")),
            (F.col("country"), F.col("master_country")),
        ]
    )


def keyed_changes(merged: DataFrame) -> DataFrame:
    """Rows of the match-merge whose address differs from the master (or is new)."""
    return merged.where(~same_as_master()).select(*UPDATE_COLUMNS, "in_master")


def updates_keyed(flat: DataFrame, parsed_master: DataFrame) -> DataFrame:
    """Keyed updates of flattened extract rows against the parsed master."""
    return keyed_changes(merge_with_master(recode_extract(flat), M.first_per_addref(parsed_master)))


def update_lines(updates: DataFrame) -> DataFrame:
    """The 200-character update record of each keyed update."""
    return updates.select(
        "addref", UPDATE_LAYOUT.render({c: F.col(c) for c in UPDATE_LAYOUT.names}).alias("line")
    )


def read_update_lines(lines: DataFrame) -> DataFrame:
    """Fields of 200-character update records, surrounding spaces removed."""
    return lines.select(*UPDATE_LAYOUT.parse("line", dot_blank=False))


# ---------------------------------------------------------------- relational policy


def relational_extract(wide: DataFrame) -> DataFrame:
    """Extract side of the relational policy, reduced to its distinct addresses."""
    stored = flatten_slots_as_stored(wide)
    return (
        stored.where(F.col("state_id").isNotNull() & ~F.col("state_id").isin(EXCLUDED_STATE_ID, "  "))
        .select(
            "custno",
            zero_pad("addref").alias("addref"),
            "town",
            map_code("state_id", STATE_CODES).alias("state_code"),
            "postcode",
        )
        .distinct()
    )


def updates_relational(wide: DataFrame, parsed_master: DataFrame) -> DataFrame:
    """Distinct extract addresses that differ from some master version.

    Both sides are reduced to distinct values first (the master to the fields
    compared), so a reference repeated on many records is compared once per
    distinct version.  A left-semi join then keeps each extract address once
    when any version of its reference differs, so no second de-duplication
    is needed after the join."""
    ex = relational_extract(wide)
    versions = parsed_master.select(
        F.col("addref").alias("m_addref"), "city", "zip", "statex", F.col("country").alias("m_country")
    ).distinct()
    differs = some_differs(
        [
            (ex["town"], versions["city"]),
            (ex["postcode"], versions["zip"]),
            (ex["state_code"], versions["statex"]),
            (F.lit(HOME_COUNTRY), versions["m_country"]),
        ]
    )
    kept = ex.join(versions, (ex["addref"] == versions["m_addref"]) & differs, "left_semi")
    return kept.select("custno", "addref", "town", "state_code", "postcode", F.lit(HOME_COUNTRY).alias("country"))


def update_lines_padded(updates: DataFrame) -> DataFrame:
    """Relational updates with their padded text line."""
    line = render_padded([(F.col(c), w) for c, w in UPDATE_PADDED_WIDTHS])
    return updates.select(*UPDATE_COLUMNS, line.alias("line"))


# ---------------------------------------------------------------- checks and profiles


def control_totals(flat: DataFrame, master_lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Stage-by-stage row counts of a keyed run, always seven rows."""
    ok_state = ~F.col("state_id").isin(EXCLUDED_STATE_ID, "")
    ex = flat.agg(
        F.count(F.lit(1)).alias("flattened"),
        F.count(F.when(ok_state, 1)).alias("after_state_filter"),
        F.count_distinct(F.when(ok_state, F.col("addref"))).alias("after_first_per_key"),
    )
    parsed = M.parse_master(master_lines)
    ma = parsed.agg(
        F.count(F.lit(1)).alias("master_lines"), F.count_distinct("addref").alias("master_keys")
    )
    up = updates.agg(
        F.count(F.lit(1)).alias("updates"), F.count(F.when(~F.col("in_master"), 1)).alias("updates_not_in_master")
    )

    def stages(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{n}', {n}" for n in names)
        return df.selectExpr(f"stack({len(names)}, {pairs}) as (stage, rows)")

    return (
        stages(ex, ["flattened", "after_state_filter", "after_first_per_key"])
        .unionByName(stages(ma, ["master_lines", "master_keys"]))
        .unionByName(stages(up, ["updates", "updates_not_in_master"]))
        .select("stage", F.col("rows").cast("bigint").alias("rows"))
    )


def slot_profile(wide: DataFrame) -> DataFrame:
    """Per slot, counts of occupied slots and of the data faults that matter.

    All slots are counted in one pass over the records, so an empty extract has its
    five rows too."""
    known = [f"{i:02d}" for i in range(1, 18)]

    def counts(i: int) -> Column:
        custno, state = F.col(f"custno{i}"), F.trim(f"state_id{i}")
        occupied = F.trim(custno) != ""
        excluded = state.isNull() | state.isin("", EXCLUDED_STATE_ID)
        unmapped = state.isNotNull() & (state != "") & ~state.isin(*known)
        return F.struct(
            F.lit(i).alias("slot"),
            F.count_if(occupied).alias("occupied"),
            F.count_if((custno != "") & (F.trim(custno) == "")).alias("space_custno"),
            F.count_if(occupied & F.col(f"addref{i}").isNull()).alias("missing_addref"),
            F.count_if(occupied & excluded).alias("excluded_state"),
            F.count_if(occupied & unmapped).alias("unmapped_state"),
        )

    return wide.agg(F.array(*[counts(i) for i in range(1, SLOTS + 1)]).alias("slots")).select(F.inline("slots"))


def conflicting_addresses(flat: DataFrame) -> DataFrame:
    """References given with more than one distinct (town, postcode, state_id)."""
    versions = (
        flat.where(F.col("addref") != "")
        .groupBy("addref", "town", "postcode", "state_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("addref")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
        .select("addref", F.col("occurrences").cast("bigint"), F.col("versions").cast("bigint"))
    )


def policy_diff(keyed: DataFrame, relational: DataFrame) -> DataFrame:
    """Per reference: emitted by the keyed policy?  How many relational rows?"""
    k = keyed.select("addref", F.lit(True).alias("keyed")).distinct()
    r = relational.groupBy("addref").agg(F.count(F.lit(1)).alias("relational_rows"))
    return k.join(r, "addref", "full").select(
        "addref",
        F.coalesce("keyed", F.lit(False)).alias("keyed"),
        F.coalesce("relational_rows", F.lit(0)).cast("bigint").alias("relational_rows"),
    )


def first_updates(updates: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` updates by reference, with their rank (a top-n, not a sort)."""
    top = updates.orderBy("addref").limit(n)
    # Window over at most n rows.
    return top.select(
        F.row_number().over(Window.orderBy("addref")).alias("rank"), *UPDATE_COLUMNS, "in_master"
    )


def state_summary(updates: DataFrame) -> DataFrame:
    """Keyed updates per state code: new addresses and changed ones."""
    return updates.groupBy("state_code").agg(
        F.count(F.when(~F.col("in_master"), 1)).alias("new_addresses"),
        F.count(F.when(F.col("in_master"), 1)).alias("changed_addresses"),
        F.count(F.lit(1)).alias("updates"),
    )


def approx_distinct_refs(flat: DataFrame, log2_size: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-blank references.  A sketch of 2^16 registers has
    a standard error of about 0.4%, which keeps the estimate within 2% with a wide
    margin.  Each task sends one sketch, whatever the number of references."""
    sketch = F.hll_sketch_agg("addref", log2_size)
    return flat.where(F.col("addref") != "").agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimate"))


def sample_updates(updates: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of updates: each is kept when a seeded hash of its
    reference falls below ``fraction``.  The choice depends only on the row and
    the seed, not on partitioning or arrival order, so reruns agree."""
    buckets = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("addref")), F.lit(buckets)) / F.lit(float(buckets))
    return updates.where(u < F.lit(fraction))


def holder_groups(flat: DataFrame) -> DataFrame:
    """Customers connected through joint accounts: (custno, group_id, members).

    Every holder of a record is linked to the record's first one, so a record with n
    holders gives n - 1 links.  Customers are numbered in order of their number, so the
    smallest node of a group is its smallest customer."""
    customers = number_rows(flat.select("custno").distinct(), ["custno"], "node")
    holders = flat.select("rec_no", "custno").distinct().join(customers, "custno")
    first = holders.groupBy("rec_no").agg(F.min("node").alias("b"))
    links = holders.join(first, "rec_no").select(F.col("node").alias("a"), "b")
    grouped = customers.join(connected_groups(links), "node", "left").select("custno", "node", F.coalesce("group", "node").alias("group"))
    groups = grouped.groupBy("group").agg(F.min("custno").alias("group_id"), F.count("*").alias("members"))
    return grouped.join(groups, "group").select("custno", "group_id", "members")


def updates_history(daily: DataFrame, parsed_master: DataFrame) -> DataFrame:
    """Keyed updates of several daily extracts, each compared with the master as the earlier
    runs left it: the update columns with ``run_date``.

    After a run that holds a reference, the master has that run's address, cut to the
    fields' widths, whether or not it was an update.  So a run compares with the last
    earlier day that has the reference, and only the first one with the master itself."""
    flat = flatten_slots(daily, keep=["rec_no", "run_date"])
    kept = flat.where(~F.col("state_id").isin(EXCLUDED_STATE_ID, ""))
    kept = kept.withColumn("state_code", map_code("state_id", STATE_CODES, "")).withColumn("country", F.lit(HOME_COUNTRY))
    values = ["custno", "town", "postcode", "state_code", "country"]
    first = keep_first(kept.select("run_date", "addref", "rec_no", "slot", *values), ["run_date", "addref"], ["rec_no", "slot"])
    width = {f.name: f.width for f in UPDATE_LAYOUT.fields}
    fields = {"city": "town", "zip": "postcode", "statex": "state_code", "master_country": "country"}
    # One row per reference and day.
    by_day = Window.partitionBy("addref").orderBy("run_date")
    left = F.struct(*[F.rtrim(F.substring(c, 1, width[c])).alias(m) for m, c in fields.items()])
    merged = merge_with_master_of(first.withColumn("before", F.lag(left).over(by_day)), M.first_per_addref(parsed_master))
    seen = F.col("before").isNotNull()
    merged = merged.select("run_date", "addref", *values, (seen | F.col("in_master")).alias("in_master"),
                           *[F.when(seen, F.col(f"before.{m}")).otherwise(F.col(m)).alias(m) for m in fields])
    return merged.where(~same_as_master()).select("run_date", *UPDATE_COLUMNS, "in_master")


def merge_with_master_of(extract: DataFrame, master_first: DataFrame) -> DataFrame:
    """Every row beside the first master line of its reference."""
    right = master_first.select("addref", "city", "zip", "statex", F.col("country").alias("master_country"))
    return match_merge(extract, right, "addref", ["city", "zip", "statex", "master_country"])


# ---------------------------------------------------------------- jobs


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return flatten_slots(read_extract(spark, root))


def _parsed_master(spark: SparkSession, root: str) -> DataFrame:
    return M.parse_master(M.read_master(spark, root))


def run_flatten_addresses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten the extract; write it as Parquet and as the 200-character file."""
    out = out or run_dir(spark, "flatten_addresses")
    with staged_output(spark, out) as staging:
        write_table(_flat(spark, root), f"{staging}/table")
        flat = spark.read.parquet(f"{staging}/table")
        write_lines(flat_lines(flat), f"{staging}/lines", ["rec_no", "slot"])
    return spark.read.parquet(f"{out}/table")


def run_flatten_addresses_rewrite(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten keeping values as stored; write Parquet and the padded text file."""
    out = out or run_dir(spark, "flatten_addresses_rewrite")
    with staged_output(spark, out) as staging:
        write_table(flatten_slots_as_stored(read_extract(spark, root)), f"{staging}/table")
        stored = spark.read.parquet(f"{staging}/table")
        write_lines(flat_lines_padded(stored), f"{staging}/lines", ["rec_no", "slot"])
    return spark.read.parquet(f"{out}/table")


def run_flat_lines_original(spark: SparkSession, root: str) -> DataFrame:
    """Each flattened row as its 200-character positional record."""
    return flat_lines(_flat(spark, root))


def run_flat_lines_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Each slot, values as stored, as a padded text line that never cuts a value."""
    return flat_lines_padded(flatten_slots_as_stored(read_extract(spark, root)))


def run_recode_flat_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The keyed extract side: state filter, state codes, first row per reference."""
    return recode_extract(_flat(spark, root))


def run_match_merge_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each first extract address beside the first master line of its reference."""
    return merge_with_master(
        recode_extract(_flat(spark, root)), M.first_per_addref(_parsed_master(spark, root))
    )


def run_address_updates_keyed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keyed updates; writes the 200-character update file in reference order."""
    out = out or run_dir(spark, "address_updates_keyed")
    with staged_output(spark, out) as staging:
        write_table(updates_keyed(_flat(spark, root), _parsed_master(spark, root)), f"{staging}/table")
        updates = spark.read.parquet(f"{staging}/table")
        write_lines(update_lines(updates), f"{staging}/lines", ["addref"])
    return spark.read.parquet(f"{out}/table")


def run_address_updates_relational(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Relational updates; writes Parquet and the padded text file."""
    out = out or run_dir(spark, "address_updates_relational")
    with staged_output(spark, out) as staging:
        write_table(updates_relational(read_extract(spark, root), _parsed_master(spark, root)), f"{staging}/table")
        updates = spark.read.parquet(f"{staging}/table")
        write_lines(update_lines_padded(updates), f"{staging}/lines", UPDATE_COLUMNS)
    return spark.read.parquet(f"{out}/table")


def run_update_lines_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Each keyed update as its 200-character update record."""
    return update_lines(updates_keyed(_flat(spark, root), _parsed_master(spark, root)))


def run_update_lines_relational(spark: SparkSession, root: str) -> DataFrame:
    """Each relational update as a padded text line."""
    return update_lines_padded(updates_relational(read_extract(spark, root), _parsed_master(spark, root)))


def run_address_update_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of a keyed run, stage by stage, for reconciling the run."""
    flat = _flat(spark, root)
    lines = M.read_master(spark, root)
    return control_totals(flat, lines, updates_keyed(flat, M.parse_master(lines)))


def run_extract_slot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per address slot, occupied slots and the faults that matter before flattening."""
    return slot_profile(read_extract(spark, root))


def run_conflicting_extract_addresses(spark: SparkSession, root: str) -> DataFrame:
    """References that the extract gives with more than one address."""
    return conflicting_addresses(_flat(spark, root))


def run_address_policy_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per reference, whether the keyed policy updates it and how many relational rows it has."""
    parsed = _parsed_master(spark, root)
    wide = read_extract(spark, root)
    return policy_diff(updates_keyed(flatten_slots(wide), parsed), updates_relational(wide, parsed))


def run_update_preview(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first ``n`` keyed updates by reference, ranked: the run's result listing."""
    return first_updates(updates_keyed(_flat(spark, root), _parsed_master(spark, root)), n)


def run_address_update_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keyed updates per state code, new and changed."""
    return state_summary(updates_keyed(_flat(spark, root), _parsed_master(spark, root)))


def run_approx_distinct_addrefs(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct references in the flattened extract, for sizing a run."""
    return approx_distinct_refs(_flat(spark, root))


def run_sample_update_audit(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable random sample of keyed updates for manual audit."""
    return sample_updates(updates_keyed(_flat(spark, root), _parsed_master(spark, root)), fraction, seed)


def run_flat_file_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the 200-character flat file, read it back by position, and give
    each line its (rec_no, slot) again by matching line numbers."""
    out = out or run_dir(spark, "flat_file_roundtrip")
    lines = sort_fixed(flat_lines(_flat(spark, root)), ["rec_no", "slot"])
    write_lines(lines, f"{out}/lines")
    keys = number_sorted(lines.select("rec_no", "slot"), "line_index", start=0)
    back = line_numbers(read_lines(spark, f"{out}/lines"))
    fields = back.select("line_index", *FLAT_LAYOUT.parse("line", dot_blank=False))
    return keys.join(fields, "line_index").select(*FLAT_COLUMNS)


def run_update_file_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the update file and read it back by position, to prove it carries every update."""
    out = out or run_dir(spark, "update_file_roundtrip")
    lines = update_lines(updates_keyed(_flat(spark, root), _parsed_master(spark, root)))
    write_lines(lines, f"{out}/lines", ["addref"])
    return read_update_lines(spark.read.text(f"{out}/lines").withColumnRenamed("value", "line"))


def run_joint_holder_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customers who are connected through joint accounts, directly or through others."""
    return holder_groups(_flat(spark, root))


def run_address_updates_keyed_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The keyed updates of several daily extracts in turn, with one update file per day."""
    out = out or run_dir(spark, "address_updates_history")
    daily = read_table(spark, root, "acct_extract_daily")
    with staged_output(spark, out) as staging:
        write_table(updates_history(daily, _parsed_master(spark, root)), f"{staging}/table")
        lines = spark.read.parquet(f"{staging}/table").select(
            "run_date", "addref", UPDATE_LAYOUT.render({c: F.col(c) for c in UPDATE_LAYOUT.names}).alias("line"))
        ordered = lines.repartitionByRange("run_date", "addref").sortWithinPartitions("run_date", "addref")
        ordered.select("run_date", F.regexp_replace("line", "[\\r\\n]", " ").alias("line")).write.partitionBy("run_date").text(f"{staging}/lines")
    return spark.read.parquet(f"{out}/table")
