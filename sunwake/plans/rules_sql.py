"""DuckDB SQL that mines itemsets and association rules by enumerating transaction subsets."""

from sunwake.plans.exploration_sql import histogram_sql
from sunwake.plans.warehouse_sql import FLARE_WAREHOUSE


def _binned_item_sql(name: str, column: str, bin_spec: str) -> str:
    """Build SQL that bins a column into an item; ``bin_spec`` alternates bin edges and labels."""
    edges = bin_spec.split()[::2]
    labels = bin_spec.split()[1::2]
    cases = " ".join(
        f"WHEN {column} BETWEEN {edges[0]} AND {edge} THEN '{name}={label}'"
        for edge, label in zip(edges[1:], labels, strict=True)
    )
    return f"CASE {cases} END"


_ITEMS = f"""
list_sort([
    {_binned_item_sql("WindSpeed", "sw_speed", "0 Slow 350 Moderate 500 Fast 1000")},
    {_binned_item_sql("BZ_State", "bz_gse", "-100 Southward -2 Neutral 2 Northward 100")},
    {_binned_item_sql("Density", "proton_density", "0 Low 8 Medium 16 High 100")},
    {_binned_item_sql("IMF_Strength", "imf_b_avg", "0 Weak 4 Moderate 8 Strong 50")},
    {_binned_item_sql("Kp_Level", "kp_index", "0 Quiet 3 Active 5 Storm 9")},
    {_binned_item_sql("Dst_Level", "dst_index", "-500 Storm -50 Disturbed -30 Quiet 100")},
    {_binned_item_sql("Flare_Event", "flare_class_encoded", "0 No_Flare 0 Flare_AB 2 Flare_C 3 Flare_MX 5")}
]) AS items
"""

TRANSACTIONS = (
    f"SELECT sample_id, {_ITEMS} FROM labeled_hours WHERE list_count(items) = 7"
)

_FREQUENT = f"""
WITH transactions AS ({TRANSACTIONS}),
subsets AS (
    SELECT [items[i + 1] FOR i IN range(7) IF mask >> i & 1 = 1] AS items
    FROM (SELECT items, unnest(range(1, 128)) AS mask FROM transactions)
    WHERE bit_count(mask) <= 4),
frequent AS (
    SELECT items, count(*) AS n, (SELECT count(*) FROM transactions) AS total
    FROM subsets GROUP BY items HAVING 100 * count(*) >= (SELECT count(*) FROM transactions))
"""

FREQUENT_ITEMSETS = f"""
{_FREQUENT}
SELECT array_to_string(items, ', ') AS itemset, len(items)::int AS item_count, n AS sample_count,
    n / total AS support
FROM frequent
"""

_CONFIDENT_RULES = f"""
{_FREQUENT}
SELECT array_to_string(a.items, ', ') AS antecedents_str,
    array_to_string(c.items, ', ') AS consequents_str,
    a.n / a.total AS antecedent_support, c.n / c.total AS consequent_support,
    whole.n / whole.total AS support, whole.n / a.n AS confidence,
    confidence / consequent_support AS lift,
    support - antecedent_support * consequent_support AS leverage,
    (1 - consequent_support) / nullif(1 - confidence, 0) AS conviction,
    2::hugeint * whole.n * whole.total >= 3::hugeint * a.n * c.n AS has_lift
FROM frequent whole
JOIN frequent a ON list_has_all(whole.items, a.items)
JOIN frequent c ON c.items = [item FOR item IN whole.items IF NOT list_contains(a.items, item)]
WHERE 10 * whole.n >= 3 * a.n
"""

ASSOCIATION_RULES = f"SELECT * EXCLUDE (has_lift) FROM ({_CONFIDENT_RULES})"

FLARE_RULES = f"""
SELECT antecedents_str, consequents_str, support, confidence, lift
FROM ({_CONFIDENT_RULES}) WHERE has_lift AND contains(consequents_str, 'Flare_Event=')
"""

TOP_FLARE_RULES = f"""
SELECT (row_number() OVER (ORDER BY round(lift, 9) DESC, antecedents_str, consequents_str))::int
    AS position, *
FROM ({FLARE_RULES}) QUALIFY position <= 10
"""

RULE_CONFIDENCE_HISTOGRAM = f"""
WITH confidences AS MATERIALIZED (SELECT 0 AS feature, confidence AS value FROM ({FLARE_RULES}))
SELECT bin, bin_start, bin_end, value_count AS rule_count, mean AS mean_confidence
FROM ({histogram_sql("confidences", 20)})
"""

RULES_ON_FEED = f"""
WITH feed AS MATERIALIZED (SELECT {_ITEMS} FROM ({FLARE_WAREHOUSE}) WHERE list_count(items) = 7),
counted AS (
    SELECT antecedents_str, consequents_str, confidence AS archive_confidence, lift AS archive_lift,
        count(*) FILTER (given) AS matched_rows,
        count(*) FILTER (given AND implied) AS confirmed_rows,
        count(*) FILTER (implied) AS implied_rows, count(items) AS total
    FROM (SELECT *, list_has_all(items, string_split(antecedents_str, ', ')) AS given,
            list_has_all(items, string_split(consequents_str, ', ')) AS implied
        FROM ({FLARE_RULES}) LEFT JOIN feed ON true)
    GROUP BY ALL)
SELECT * EXCLUDE (implied_rows, total), confirmed_rows / nullif(total, 0) AS feed_support,
    confirmed_rows / nullif(matched_rows, 0) AS feed_confidence,
    feed_confidence * total / nullif(implied_rows, 0) AS feed_lift,
    confirmed_rows > 0 AND 100 * confirmed_rows >= total AND 10 * confirmed_rows >= 3 * matched_rows
        AND 2 * confirmed_rows * total >= 3 * matched_rows * implied_rows AS still_holds
FROM counted
"""
