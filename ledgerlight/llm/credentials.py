"""Detection of secrets and their related credential parts in text. Runs entirely in the JVM.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are reported on their own.
Weak ones, such as a host name or a short password, are reported only when an interval join finds complementary parts
nearby in the same scope (a paragraph).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.llm.documents import fingerprint, select_id_and_text
from ledgerlight.operators.joins import lookup_join
from ledgerlight.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Reporting threshold for a single part's weight, or for the sum of the maximum weight per role among linked parts.
MIN_CREDENTIAL_SCORE = 3


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of credential part.

    Group 1 of ``pattern`` captures the value and must end the match. The value is valid only if it matches ``shape``.
    """

    kind: str
    role: str
    weight: int
    pattern: str
    shape: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_LOGIN_LABEL = r"\b(?:user(?:_?name|_?id)?|uid|login|client_?id|account(?:_?id)?)"
_HOST_LABEL = r"\b(?:host(?:_?name)?|server|endpoint)"
_HOST = r"[a-z0-9][a-z0-9.-]*[a-z0-9](?::\d+)?"

RULES = (
    Rule(
        "assign",
        SECRET,
        3,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        ".{6}",
    ),
    Rule("access", IDENTIFIER, 3, "(AKIA[A-Z0-9]{16,})"),
    Rule("hex", SECRET, 3, "([0-9a-f]{24,})"),
    Rule(
        "password",
        SECRET,
        2,
        rf"""(?i)p(?<![a-z]p)(?:ass(?:word|wd)?|wd|in){_ASSIGNMENT}([^\s"',;&]{{3,}})""",
    ),
    Rule("url_password", SECRET, 2, r"://[^\s/:@]+:([^\s/@]+)(?=@)"),
    Rule(
        "key_body",
        SECRET,
        1,
        r"(?<![\w+/-])([\w+/-]{24,}+={0,2})",
        r"\A(?=.*\d)(?=.*[a-z])(?=.*[A-Z])",
    ),
    Rule(
        "login",
        IDENTIFIER,
        1,
        rf"(?i)(?:{_LOGIN_LABEL}{_ASSIGNMENT}|://(?=[^\s/:@]+:[^\s/@]+@))([\w.@+-]{{2,}})",
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        1,
        rf"(?i)(?:://(?:[^\s/@]+@)?|{_HOST_LABEL}{_ASSIGNMENT}(?!\w+://))({_HOST})",
    ),
)
_SCOPE_END = Rule("blank_line", "scope_end", 0, r"(\n[ \t\r]*\n)")
_DOCUMENT_KEY = ["doc_id", "fingerprint"]


def find_credentials(
    docs: DataFrame, rules: Sequence[Rule] = RULES, max_distance: int = 200
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings ordered by start offset and then by rule.

    A finding has a ``kind``, a ``role``, the ``start`` and exclusive ``end`` of its value in code points, and the
    ``match_start`` of the full match, including any label. ``linked`` flags whether it is linked into a credential.
    Matches of one rule are leftmost and non-overlapping. A secret is linked to the identifiers and endpoints within
    ``max_distance`` characters if their combined score reaches ``MIN_CREDENTIAL_SCORE``. A weak part is reported only
    if it is linked and not contained in a strong one.

    Null or empty text has no findings, and text is never truncated. Rows with a null or duplicate id are each
    evaluated on their own text. Other columns are ignored, and empty input gives an empty result.
    """
    matches = materialize(_find_matches(select_id_and_text(docs), rules))
    parts = materialize(_locate_parts(matches))
    links = _link_parts(parts, max_distance)
    linked_parts = links.select(
        *_DOCUMENT_KEY,
        F.inline(F.array("secret", "partner")),
        F.lit(True).alias("linked"),
    )
    strong_parts = parts.filter(F.col("part.weight") >= MIN_CREDENTIAL_SCORE).select(
        *_DOCUMENT_KEY, "part.*", F.lit(False).alias("linked")
    )
    fields = ["start", "rule", "end", "kind", "role", "match_start"]
    doc_findings = (
        strong_parts.unionByName(linked_parts)
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY, *fields)
        .agg(F.max("linked").alias("linked"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct(*fields, "linked"))).alias("found"))
    )
    findings = F.coalesce(
        F.transform("found", lambda finding: finding.dropFields("rule")), F.array()
    )
    return lookup_join(
        matches.select(*_DOCUMENT_KEY), doc_findings, _DOCUMENT_KEY
    ).select("doc_id", findings.alias("findings"))


def _find_matches(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rule matches for each document, dropping the text.

    Weak non-secret parts and scope boundaries are matched only in documents where a secret or strong rule matches.
    """
    primary, supporting = [], []
    for rule_index, rule in enumerate([*rules, _SCOPE_END]):
        (
            primary
            if rule.role == SECRET or rule.weight >= MIN_CREDENTIAL_SCORE
            else supporting
        ).append(_match_rule(rule_index, rule))
    matches = F.when(F.size("leading") > 0, F.concat("leading", *supporting))
    return texts.withColumn("leading", F.concat(*primary)).select(
        "doc_id",
        fingerprint(F.col("text")).alias("fingerprint"),
        matches.alias("matches"),
    )


def _match_rule(rule_index: int, rule: Rule) -> Column:
    """Return an array column of the rule's matches.

    Spark does not expose match offsets, so each match records its ``stride`` from the end of the previous match.
    """
    pattern = F.lit(rule.pattern)
    raw_matches = F.arrays_zip(
        F.regexp_extract_all("text", pattern, 1).alias("value"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.split("text", rule.pattern).alias("gap"),
    )

    def build_match_struct(raw_match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.weight).alias("weight"),
            index.alias("index"),
            (F.length(raw_match["gap"]) + F.length(raw_match["whole"])).alias("stride"),
            F.length(raw_match["value"]).alias("length"),
            F.length(raw_match["whole"]).alias("match_length"),
            raw_match["value"].rlike(rule.shape).alias("counts"),
        )

    return F.when(
        F.col("text").rlike(rule.pattern), F.transform(raw_matches, build_match_struct)
    ).otherwise(F.array())


def _locate_parts(matches: DataFrame) -> DataFrame:
    """Return one row per valid ``part``, with its ``scope``. No window partition spans more than one document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum("stride").over(
        doc_window.partitionBy(*_DOCUMENT_KEY, "rule").orderBy("index")
    )
    running_window = doc_window.orderBy("start", F.desc("weight"), "rule")
    is_scope_end = F.col("role") == _SCOPE_END.role
    is_strong = F.col("weight") >= MIN_CREDENTIAL_SCORE
    covered_to = F.max(F.when(is_strong, F.col("end")).otherwise(0)).over(
        running_window
    )
    part = F.struct("start", "rule", "end", "kind", "role", "weight", "match_start")
    return (
        matches.dropna(subset="matches")
        .dropDuplicates(_DOCUMENT_KEY)
        .select(*_DOCUMENT_KEY, F.inline("matches"))
        .withColumns(
            {
                "start": end - F.col("length"),
                "end": end,
                "match_start": end - F.col("match_length"),
            }
        )
        .filter("counts")
        .withColumns(
            {
                "scope": F.count_if(is_scope_end).over(running_window),
                "covered_to": covered_to,
            }
        )
        .filter(~is_scope_end & (is_strong | (F.col("end") > F.col("covered_to"))))
        .select(*_DOCUMENT_KEY, "scope", part.alias("part"))
    )


def _link_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Pair each ``secret`` with each nearby ``partner``, keeping credentials that reach the minimum score.

    The interval join is binned, so its cost scales with the number of parts rather than the number of pairs in a scope.
    """

    def explode_bins(df: DataFrame, alias: str, margin: int) -> DataFrame:
        low = F.col("part.start") - margin
        high = F.col("part.end") + margin
        bins = F.sequence(
            F.floor(low / max(max_distance, 1)), F.floor(high / max(max_distance, 1))
        )
        return df.select(
            *_DOCUMENT_KEY,
            "scope",
            F.explode(bins).alias("bin"),
            F.col("part").alias(alias),
        )

    def max_weight(role: str) -> Column:
        weight = F.when(
            F.col("partner.role") == role, F.col("partner.weight")
        ).otherwise(0)
        return F.max(weight).over(Window.partitionBy(*_DOCUMENT_KEY, "secret"))

    is_secret = F.col("part.role") == SECRET
    secrets = explode_bins(parts.filter(is_secret), "secret", max_distance)
    partners = explode_bins(parts.filter(~is_secret), "partner", 0)
    gap = F.greatest(
        F.col("secret.start") - F.col("partner.end"),
        F.col("partner.start") - F.col("secret.end"),
    )
    return (
        lookup_join(secrets, partners, [*_DOCUMENT_KEY, "scope", "bin"], "inner")
        .filter(gap.between(0, max_distance))
        .withColumn(
            "evidence",
            F.col("secret.weight") + max_weight(IDENTIFIER) + max_weight(ENDPOINT),
        )
        .filter(F.col("evidence") >= MIN_CREDENTIAL_SCORE)
    )
