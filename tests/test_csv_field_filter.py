"""Tests for filtering CSV records on one field before they are parsed or shuffled. All records are synthetic."""

import csv
import random
from ledgerlight.staging.extract import extract_states
from tests.support import rows_of, task_figures


def test_state_filter_uses_each_file_header_and_runs_before_shuffle(
    spark, tmp_path, configure
):
    (source_dir := tmp_path / "csv").mkdir()
    rng, n_excluded = random.Random(1), 200_000
    excluded_csv = "".join(f"{rng.randbytes(50).hex()},CA\n" for _ in range(n_excluded))
    (source_dir / "a.csv").write_text(
        f'Recipient_City,Recipient_State\n{excluded_csv}"a,""b","tx"\r\nTX\n"c\nd,TX\n",NY\n'
    )
    (source_dir / "b.csv").write_text("Recipient_State,Recipient_City\nNY,e\nCA,TX\n")
    (source_dir / "c.csv").write_text("Recipient_City\nTX\n")
    # The markers for all lines exceed this broadcast threshold, as a very large file's would exceed any threshold.
    configure({"spark.sql.autoBroadcastJoinThreshold": "12k"})
    with task_figures(spark) as metrics:
        extract_df = extract_states(
            spark, str(source_dir), ("TX", "NY"), str(tmp_path / "extract")
        )
    assert rows_of(extract_df, "file_id", "feed_seq", "recipient_city") == [
        (1, n_excluded + 1, 'a,"b'),
        (1, n_excluded + 3, "c\nd,TX\n"),
        (2, 1, "e"),
    ]
    assert metrics["shuffleWriteBytes"] < len(excluded_csv) / 4
