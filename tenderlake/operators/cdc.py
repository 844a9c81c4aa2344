"""Hash-based change capture: classify landed copies and merge them into state.

State is three tables: ``notices`` (one row per id), ``parties`` (a bag owned
by a notice) and ``changelog`` (one event per new or modified version).
A landed copy is compared with the copy of the same id that arrived before it
(or, for the first copy, with the hash stored in state):

* ``new``       -- no previous hash and the id is not in state;
* ``unchanged`` -- the hash equals the previous hash;
* ``modified``  -- otherwise.

Versions apply in arrival order, so A -> B -> A logs new, modified, modified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_utc
from ..schemas import CHANGELOG_COLUMNS, NOTICE_COLUMNS, PARTY_COLUMNS
from .ranking import global_rank
from .roles import primary_buyer_columns


def classify_changes(keys: DataFrame, state_notices: DataFrame) -> DataFrame:
    """Classify each distinct copy ``(notice_id, arrival_seq, content_hash)``.

    The previous copy of an id is found without grouping by id (a hot id
    would otherwise land in one task): copies get a global rank in
    (notice_id, arrival_seq) order, range-partitioned so a hot id spans many
    tasks, and each copy is equi-joined to the copy ranked just before it.
    Only first copies (one per id) are joined to the stored hashes.
    """
    copies = keys.select("notice_id", "arrival_seq", "content_hash").dropDuplicates(["notice_id", "arrival_seq"])
    ranked = global_rank(copies, [F.col("notice_id").asc(), F.col("arrival_seq").asc()], name="_g")
    before = ranked.select(
        (F.col("_g") + 1).alias("_g"),
        F.col("notice_id").alias("_prev_id"),
        F.col("content_hash").alias("_prev_copy_hash"),
    )
    linked = ranked.join(before, "_g", "left").select(
        "notice_id", "arrival_seq", "content_hash",
        F.when(F.col("_prev_id") == F.col("notice_id"), F.col("_prev_copy_hash")).alias("_prev_copy_hash"),
        (F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("notice_id"))).alias("_first"),
    )
    stored = state_notices.select("notice_id", F.col("content_hash").alias("_stored_hash"), F.lit(True).alias("_known"))
    firsts = linked.where("_first").join(stored, "notice_id", "left")
    rest = linked.where(~F.col("_first")).withColumn("_stored_hash", F.lit(None).cast("string")).withColumn(
        "_known", F.lit(None).cast("boolean")
    )
    both = firsts.unionByName(rest)
    prev = F.coalesce(F.col("_prev_copy_hash"), F.col("_stored_hash"))
    change = (
        F.when(prev.isNull() & F.col("_known").isNull(), F.lit("new"))
        .when(F.col("content_hash") == prev, F.lit("unchanged"))
        .otherwise(F.lit("modified"))
    )
    return both.select("notice_id", "arrival_seq", "content_hash", prev.alias("prev_hash"), change.alias("change_type"))


def publication_date(issue_date: Column, has_hit: Column, hit_publication: Column) -> Column:
    """The hit's publicationDate; the issue date only when there is no hit or
    the hit's date is an empty string (a null date in a hit stays null)."""
    return F.when(has_hit & ~hit_publication.eqNullSafe(F.lit("")), hit_publication).otherwise(issue_date)


def with_hits(copies: DataFrame, landed_hits: DataFrame) -> DataFrame:
    """Attach each copy's search hit (first occurrence per id) as ``_has_hit``
    and ``_hit_publication``."""
    hits = landed_hits.select(
        "notice_id", F.lit(True).alias("_has_hit"), F.col("publication_date").alias("_hit_publication")
    )
    return copies.join(hits, "notice_id", "left").withColumn("_has_hit", F.coalesce("_has_hit", F.lit(False)))


def notice_row_columns(
    first_seen: Column, last_seen: Column, n_organizations: Column | None = None, n_parties: Column | None = None
) -> list[Column]:
    """The 13 stored notice columns of a shredded copy joined by :func:`with_hits`.
    The counts default to the sizes of the ``orgs`` and ``parties`` arrays."""
    return [
        F.col("notice_id"),
        F.col("root_type"),
        F.col("notice_type_code"),
        F.col("issue_date"),
        publication_date(F.col("issue_date"), F.col("_has_hit"), F.col("_hit_publication")).alias("publication_date"),
        F.col("procedure_id"),
        F.col("customization_id"),
        F.col("content_hash"),
        F.col("xml_size").cast("int").alias("xml_size"),
        (F.size("orgs") if n_organizations is None else n_organizations).cast("int").alias("n_organizations"),
        (F.size("parties") if n_parties is None else n_parties).cast("int").alias("n_parties"),
        first_seen.alias("first_seen"),
        last_seen.alias("last_seen"),
    ]


def notice_rows(copies: DataFrame, landed_hits: DataFrame, run_ts) -> DataFrame:
    """Stored notice rows of shredded copies, stamped with ``run_ts``.  Copies
    may carry the counts ``n_organizations`` and ``n_parties`` in place of the
    ``orgs`` and ``parties`` arrays."""
    ts = iso_utc(F.lit(run_ts).cast("timestamp"))
    counts = {}
    if "orgs" not in copies.columns:
        counts = {"n_organizations": F.col("n_organizations"), "n_parties": F.col("n_parties")}
    return with_hits(copies, landed_hits).select(*notice_row_columns(ts, ts, **counts))


def distinct_copies(shredded: DataFrame) -> DataFrame:
    """One shredded row per (notice_id, arrival_seq); equal keys are the same file."""
    return shredded.dropDuplicates(["notice_id", "arrival_seq"])


def apply_copies(
    state_notices: DataFrame,
    state_parties: DataFrame,
    copies: DataFrame,
    landed_hits: DataFrame,
    ts: Column,
    source: str,
    classification: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply shredded copies to state in arrival order.

    ``copies`` are distinct shredded copies (already restricted to those that
    should be applied); ``ts`` is a column giving each copy's run time.
    Returns ``(notices, parties, changelog)``:

    * an id with a new or modified copy becomes the notice row of its last such
      copy, ``first_seen`` kept from state when present;
    * an id with only unchanged copies gets only ``last_seen`` updated;
    * ids without copies are untouched; nothing is deleted;
    * parties of changed ids are replaced by those of the last changed copy;
    * one changelog event per new or modified copy, with the copy's ``batch_id`` if
      copies have one.
    """
    cls = classification if classification is not None else classify_changes(copies, state_notices)
    enriched = (
        copies.join(cls.select("notice_id", "arrival_seq", "change_type"), ["notice_id", "arrival_seq"])
        .withColumn("_ts", ts)
        .withColumn("_changed", F.col("change_type").isin("new", "modified"))
    )
    enriched = with_hits(enriched, landed_hits)
    ts_text = iso_utc(F.col("_ts"))

    # Changelog: one event per changed copy.
    changelog = enriched.where("_changed").select(
        "notice_id",
        "arrival_seq",
        "change_type",
        publication_date(F.col("issue_date"), F.col("_has_hit"), F.col("_hit_publication")).alias("publication_date"),
        "root_type",
        *primary_buyer_columns(),
        F.size("parties").cast("int").alias("n_parties"),
        ts_text.alias("detected_at"),
        F.lit(source).alias("source"),
        *_batch_id(copies),
    )

    # Per id: the last changed copy (as a full notice row with its parties),
    # the first and last run times.
    # Copies may carry the pool's size instead of the pool itself.
    n_orgs = F.col("n_organizations") if "orgs" not in enriched.columns else None
    row = F.struct(*notice_row_columns(ts_text, ts_text, n_organizations=n_orgs), F.col("parties").alias("_parties"))
    per_id = enriched.groupBy("notice_id").agg(
        F.max_by(row, F.when(F.col("_changed"), F.col("arrival_seq"))).alias("_row"),
        F.min_by(ts_text, F.col("arrival_seq")).alias("_first_ts"),
        F.max_by(ts_text, F.col("arrival_seq")).alias("_last_ts"),
    )
    stored = state_notices.select(*[F.col(c).alias(f"_s_{c}") for c in NOTICE_COLUMNS])
    merged = stored.join(per_id, F.col("_s_notice_id") == F.col("notice_id"), "full_outer")
    changed = F.col("_row").isNotNull()
    in_state = F.col("_s_notice_id").isNotNull()
    out = []
    for c in NOTICE_COLUMNS:
        if c == "notice_id":
            out.append(F.coalesce(F.col("_s_notice_id"), F.col("notice_id")).alias(c))
        elif c == "first_seen":
            out.append(F.when(in_state, F.col("_s_first_seen")).otherwise(F.col("_first_ts")).alias(c))
        elif c == "last_seen":
            out.append(F.coalesce(F.col("_last_ts"), F.col("_s_last_seen")).alias(c))
        else:
            out.append(F.when(changed, F.col(f"_row.{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
    # An id seen only in malformed or unchanged copies and absent from state has
    # no row to keep.
    notices = merged.where(in_state | changed).select(*out)

    changed_ids = per_id.where(F.col("_row").isNotNull()).select("notice_id")
    kept = state_parties.join(changed_ids, "notice_id", "left_anti").select(*PARTY_COLUMNS)
    fresh = (
        per_id.where(F.col("_row").isNotNull())
        .select("notice_id", F.explode("_row._parties").alias("p"))
        .select("notice_id", *[F.col(f"p.{c}").alias(c) for c in PARTY_COLUMNS if c != "notice_id"])
    )
    parties = kept.unionByName(fresh)
    return notices, parties, changelog


def _batch_id(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "batch_id"]


def changelog_table(changelog: DataFrame) -> DataFrame:
    """The stored changelog columns and the batch, if given (drops ``arrival_seq``)."""
    return changelog.select(*CHANGELOG_COLUMNS, *_batch_id(changelog))


def high_water_mark(notices: DataFrame) -> DataFrame:
    """Greatest non-empty publication date, compared as text; null if none."""
    return notices.agg(F.max(F.nullif(F.col("publication_date"), F.lit(""))).alias("max_publication_date"))


def state_summary(notices: DataFrame, parties: DataFrame, changelog: DataFrame) -> DataFrame:
    """One row: totals of state and this run's events by type (zeros when empty).

    The three inputs are tagged and unioned so one aggregate yields the row.
    """
    tag = F.lit(None).cast("string")
    rows = (
        notices.select(F.lit("n").alias("_t"), tag.alias("_c"))
        .unionByName(parties.select(F.lit("p").alias("_t"), tag.alias("_c")))
        .unionByName(changelog.select(F.lit("c").alias("_t"), F.col("change_type").alias("_c")))
    )
    return rows.agg(
        F.count_if(F.col("_t") == "n").cast("long").alias("notices"),
        F.count_if(F.col("_t") == "p").cast("long").alias("parties"),
        F.count_if((F.col("_t") == "c") & (F.col("_c") == "new")).cast("long").alias("changelog_new"),
        F.count_if((F.col("_t") == "c") & (F.col("_c") == "modified")).cast("long").alias("changelog_modified"),
    )
