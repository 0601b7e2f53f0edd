"""Deduplicate redelivered feed rows by sequence number (`seq`)."""

from pyspark.sql import DataFrame

from skyherald.jobs import names
from skyherald.sources.scratch import materialize
from skyherald.sources.store import Step, Transaction


def claim_unprocessed_rows(
    tx: Transaction,
    feed: str,
    df: DataFrame,
    *,
    quarantine_repeats: bool = False,
    seq_range: tuple[int | None, int | None] | None = None,
) -> DataFrame:
    """Return rows whose seq is new to `feed`, including out-of-order ones, and mark them as processed.

    The receipts lookup is skipped if every seq is above the high-water mark; otherwise only the input's
    seq range is read. Pass `seq_range` if it is already known.
    """
    receipts_table = names.receipts_table(feed)
    min_seq, max_seq = seq_range or df.selectExpr("min(seq)", "max(seq)").first()
    if min_seq is None:
        return df
    high_water_mark = tx.last_step(receipts_table)
    if high_water_mark is not None and min_seq <= high_water_mark:
        processed_seqs = tx.read(receipts_table).filter(
            f"seq BETWEEN {min_seq} AND {max_seq}"
        )
        if quarantine_repeats:
            duplicates = df.join(processed_seqs, "seq", "left_semi").selectExpr(
                *df.columns, "'redelivered' AS reason"
            )
            tx.append(names.quarantine_table(feed), duplicates)
        df = materialize(
            df.join(processed_seqs, "seq", "left_anti").select(*df.columns), "unseen"
        )
        max_seq = max(max_seq, high_water_mark)
    tx.append(receipts_table, df.select("seq"))
    tx.mark_done(Step(receipts_table, max_seq))
    return df
