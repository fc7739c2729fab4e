"""DuckDB reference queries for the jobs that use precomputed scores."""

from foldwright.jobs import tables_sql as t

_MEMBERS = ("risk_a", "risk_b", "risk_c")
_TRAIN_SCORES = f"""(
    SELECT column_name AS member, cell AS p, label
    FROM {t.cells("booking_train", _MEMBERS, t.finite_or_null("{0}"))} JOIN {t.LABELLED_BOOKINGS} USING (row_no))"""
_TEST_SCORES = f"""(
    SELECT row_no, column_name AS member, cell AS p FROM {t.cells("booking_test", _MEMBERS, t.finite_or_null("{0}"))})"""
_DECISION = "CASE WHEN adjusted >= 0.5 THEN 'True' WHEN adjusted < 0.5 THEN 'False' ELSE cancelled END"
_ACCURACIES = ", ".join(
    f"greatest(avg(CAST(({name} >= 0.5) = (label = 1) AS INTEGER)) OVER (), 1e-6) AS {name[-1]}"
    for name in _MEMBERS
)
# Rows where all three scores are finite, with the ensemble members' accuracies as columns a, b and c.
_COMPLETE_BOOKINGS = f"""(
    SELECT *, {_ACCURACIES} FROM {t.LABELLED_BOOKINGS}
    WHERE isfinite(risk_a) AND isfinite(risk_b) AND isfinite(risk_c))"""


def _threshold_sweep_sql(scores: str) -> str:
    return f"""(
    SELECT member, tick, count(*) AS labelled, count(p) AS row_count,
           count(*) FILTER ((p >= tick / 400) = (label = 1)) AS correct_count,
           count(*) FILTER ((p >= 0.5) = (label = 1)) AS correct_at_half
    FROM {scores}, range(168, 233) AS ticks(tick) GROUP BY ALL)"""


def _weighted_blend_sql(power: int) -> str:
    weights = [f"pow({name[-1]}, {power})" for name in _MEMBERS]
    return f"({' + '.join(f'{w} * {name}' for w, name in zip(weights, _MEMBERS))}) / ({' + '.join(weights)})"


def _group_consensus_sql(scores: str) -> str:
    return f"""(
    SELECT *, CASE WHEN group_size >= 2 AND round(group_mean, 9) >= 0.88 THEN greatest(p, group_mean)
                   WHEN group_size >= 2 AND round(group_mean, 9) <= 0.12 THEN least(p, group_mean)
                   ELSE p END AS adjusted
    FROM (SELECT *, count(*) OVER party AS group_size, avg(p) OVER party AS group_mean
          FROM {scores} WINDOW party AS (PARTITION BY split_part(booking_id, '_', 1))))"""


MEMBER_ACCURACY = f"""
SELECT member, row_count, correct_count, correct_count / nullif(row_count, 0) AS accuracy
FROM {_threshold_sweep_sql(_TRAIN_SCORES)} WHERE tick = 200"""

PRIOR_RENT_ERROR = f"""
SELECT count(target) AS row_count, -sqrt(avg(pow(target - prior_rent, 2))) AS score
FROM {t.RENTED_LISTINGS} WHERE isfinite(prior_rent)"""

ACCURACY_BY_THRESHOLD = f"""
SELECT member, CAST(tick - 168 AS INTEGER) AS step_no, tick / 400 AS threshold, row_count, correct_count,
       correct_count / nullif(row_count, 0) AS accuracy,
       row_number() OVER (PARTITION BY member ORDER BY correct_count DESC, tick) = 1 AS is_best
FROM {_threshold_sweep_sql(_TRAIN_SCORES)}"""

TUNED_THRESHOLDS = f"""
WITH rules(setting, low, high, step, gain, min_labelled, min_rows, min_share) AS (
    VALUES ('single', 180, 220, 2, 0.0015, 300, 100, 0.8), ('fast', 184, 216, 2, 0.001, 350, 100, 0.8),
           ('auto', 168, 232, 1, 0.0015, 0, 10, 0.7), ('stable', 168, 232, 1, 0.0015, 0, 10, 0.7),
           ('aggressive', 168, 232, 1, 0.0015, 0, 10, 0.7)),
best AS (
    SELECT *, labelled >= min_labelled AND row_count >= greatest(min_rows, floor(min_share * labelled)) AS tried,
           tried AND correct_count - correct_at_half >= gain * row_count AS moved, if(moved, tick, 200) AS tuned
    FROM {_threshold_sweep_sql(_TRAIN_SCORES)} JOIN rules ON tick BETWEEN low AND high AND tick % step = 0
    QUALIFY row_number() OVER (PARTITION BY member, setting ORDER BY correct_count DESC, tick) = 1)
SELECT member, setting,
       CASE setting WHEN 'stable' THEN 200 WHEN 'aggressive' THEN least(greatest(tuned, 184), 216)
                    ELSE tuned END / 400 AS threshold,
       if(tried, if(moved, correct_count, correct_at_half) / row_count, NULL) AS accuracy
FROM best"""

SCORE_COVERAGE = f"""
SELECT member, train_gaps, test_gaps, test_gaps = 0 AS usable, complete_rows,
       complete_rows >= greatest(10, 7 * labelled // 10) AND min(test_gaps) OVER () = 0 AS can_blend
FROM (SELECT member, count(*) AS labelled, count(*) - count(p) AS train_gaps,
             (SELECT count(*) FROM {_COMPLETE_BOOKINGS}) AS complete_rows
      FROM {_TRAIN_SCORES} GROUP BY member)
JOIN (SELECT member, count(*) - count(p) AS test_gaps FROM {_TEST_SCORES} GROUP BY ALL) USING (member)"""

WEIGHTED_BLENDS = f"""
SELECT row_no, {_weighted_blend_sql(1)} AS blend_1, {_weighted_blend_sql(2)} AS blend_2, {_weighted_blend_sql(3)} AS blend_3 FROM {_COMPLETE_BOOKINGS}"""

BLEND_CHOICE = f"""
WITH blends AS (
    SELECT label, risk_c, (a * a * risk_a + b * b * risk_b) / (a * a + b * b) AS squared,
           (pow(a, 3) * risk_a + pow(b, 3) * risk_b) / (pow(a, 3) + pow(b, 3)) AS cubed
    FROM {_COMPLETE_BOOKINGS}),
scores AS (
    SELECT label, unnest([1, 2, 3, 4]) AS member,
           round(unnest([squared, cubed, risk_c, 0.65 * risk_c + 0.35 * squared]), 9) AS p
    FROM blends),
best AS (
    SELECT *, correct_count - correct_at_half >= 0.0015 * row_count AS moved,
           if(moved, correct_count, correct_at_half) AS correct
    FROM {_threshold_sweep_sql("scores")} QUALIFY row_number() OVER (PARTITION BY member ORDER BY correct_count DESC, tick) = 1)
SELECT ['blend_sq', 'blend_cube', 'stack', 'stack_blend'][member] AS config, if(moved, tick, 200) / 400 AS threshold,
       correct / row_count AS accuracy, row_number() OVER (ORDER BY correct DESC, member) = 1 AS chosen
FROM best"""

GROUP_PURITY = f"""
WITH labelled AS {t.LABELLED_BOOKINGS},
options AS (FROM {t.cells("labelled", t.columns("booking_train", t.TEXT))}, {t.SEPARATORS}),
structured AS (
    SELECT column_name FROM options WHERE value_rank <= 500 AND cell IS NOT NULL GROUP BY column_name, turn
    HAVING 5 * count(*) FILTER (contains(cell, separator)) >= 3 * count(*)),
splittable AS (
    SELECT column_name, turn FROM options SEMI JOIN structured USING (column_name) WHERE rank <= 500 GROUP BY ALL
    HAVING 5 * count(*) FILTER (contains(cell, separator)) >= 3 * count(*)),
parties AS (
    SELECT column_name, place, turn, separator, split_part(coalesce(cell, ''), separator, 1) AS party,
           count(*) AS n, greatest(sum(label), sum(1 - label)) AS majority
    FROM options SEMI JOIN splittable USING (column_name, turn) JOIN labelled USING (row_no)
    GROUP BY ALL HAVING n >= 2),
measured AS (
    FROM (SELECT column_name, place, turn, separator, count(*) AS group_count, sum(majority) / sum(n) AS purity
          FROM parties GROUP BY ALL HAVING group_count >= 12)
    SELECT *, round(purity - (SELECT greatest(avg(label), 1 - avg(label)) FROM labelled), 9) AS gain
    QUALIFY turn = min(turn) OVER (PARTITION BY column_name))
SELECT column_name, separator, group_count, purity, gain,
       gain > 0.08 AND row_number() OVER (ORDER BY gain DESC, place) = 1 AS chosen
FROM measured"""

PARTY_CONSENSUS = f"""
SELECT row_no, group_size, group_mean, adjusted
FROM {_group_consensus_sql("(SELECT *, risk_a AS p FROM booking_test WHERE isfinite(risk_a))")}"""

BLENDED_SUBMISSION = f"""
WITH weights AS (
    SELECT unnest({list(_MEMBERS)}) AS member, pow(coalesce(unnest([a, b, c]), 1e-6), 2) AS weight
    FROM (SELECT max(a) AS a, max(b) AS b, max(c) AS c FROM {_COMPLETE_BOOKINGS})),
gapless AS (FROM {_TEST_SCORES} QUALIFY count(*) OVER (PARTITION BY member) = count(p) OVER (PARTITION BY member)),
blended AS (
    SELECT row_no, booking_id, sum(weight * p) / sum(weight) AS p
    FROM gapless JOIN weights USING (member) JOIN booking_test USING (row_no) GROUP BY ALL)
SELECT row_pos, coalesce(test.booking_id, template.booking_id) AS booking_id, adjusted AS probability,
       {t.format_booking_label(_DECISION)} AS cancelled
FROM {t.ranked("booking_template")} AS template
LEFT JOIN {t.ranked("booking_test")} AS test USING (row_pos)
LEFT JOIN {_group_consensus_sql("blended")} AS answer ON answer.row_no = test.row_no"""
