"""Tests for broadcast behavior during community detection iterations."""

from ledgerlight.network import communities
from ledgerlight.storage.scratch import materialize


def test_large_recipient_tables_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        communities, "materialize", lambda df: df.explain() or materialize(df)
    )
    payments_df = spark.range(20_000).selectExpr(
        "string(id % 2) AS manufacturer_id", "md5(string(id)) AS recipient_id"
    )
    sizes_df = (
        communities.find_communities(payments_df)
        .select("community_id", "community_size")
        .distinct()
    )
    assert sorted(sizes_df.collect()) == [("0", 10_001), ("1", 10_001)]
    assert "BroadcastHashJoin [recipient_id" not in capsys.readouterr().out
