"""Row-level feature queries in DuckDB SQL."""

from riskloom.queries.inputs_sql import finite_or_null, merged, payments

_TIME_FLAGS = """(day IN (5, 6))::int AS is_weekend, (hour >= 22 OR hour <= 6)::int AS is_night,
    (hour BETWEEN 9 AND 17)::int AS is_business_hours, (hour IN (12, 13, 18, 19, 20))::int AS is_peak_hours"""
_CYCLICAL_FEATURES = """day * 24 + hour AS hour_of_week, sin(2 * pi() * hour / 24) AS hour_sin,
       cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * day / 7) AS day_sin, cos(2 * pi() * day / 7) AS day_cos"""


def _to_decimal_string(expr: str) -> str:
    """Build SQL that formats a double as DuckDB's shortest string representation, expanding scientific notation."""
    fixed_point = f"regexp_replace(try_cast({expr}::varchar AS decimal(38, 18))::varchar, '([0-9])0*$', '\\1')"
    return f"if(contains({expr}::varchar, 'e'), {fixed_point}, {expr}::varchar)"


TIME_FEATURES = f"""
SELECT transactionid, hour AS transactiondt_hour, day AS transactiondt_day,
       coalesce(t, 0) / 604800 AS transactiondt_week,
       {_TIME_FLAGS}, t / 86400 AS days_since_start, {_CYCLICAL_FEATURES}
FROM {payments()}"""

TIME_FEATURES_WHOLE_UNITS = f"""
SELECT transactionid, hour AS transactiondt_hour, day AS transactiondt_day,
       floor(coalesce(t, 0) / 604800)::bigint AS transactiondt_week, {_TIME_FLAGS}, {_CYCLICAL_FEATURES}
FROM (SELECT * REPLACE (floor(hour)::int AS hour, floor(day)::int AS day) FROM {payments()})"""

CALENDAR_FEATURES = """
SELECT transactionid, isodow(moment) - 1 AS transactiondt_dayofweek,
       (isodow(moment) > 5)::int AS transactiondt_is_weekend,
       hour(moment) // 6 AS transactiondt_time_of_day,
       sin(2 * pi() * hour(moment) / 24) AS transactiondt_hour_sin,
       cos(2 * pi() * hour(moment) / 24) AS transactiondt_hour_cos,
       sin(2 * pi() * transactiondt_dayofweek / 7) AS transactiondt_dow_sin,
       cos(2 * pi() * transactiondt_dayofweek / 7) AS transactiondt_dow_cos,
       sin(2 * pi() * month(moment) / 12) AS transactiondt_month_sin
FROM (SELECT transactionid, TIMESTAMP '2024-01-01' AS origin,
             CASE WHEN transactiondt BETWEEN date_diff('second', origin, TIMESTAMP '0001-01-01')
                                         AND date_diff('second', origin, TIMESTAMP '9999-12-31 23:59:59')
                  THEN origin + to_microseconds(transactiondt * 1000000) END AS moment
      FROM train_transaction)"""

AMOUNT_FEATURES = f"""
SELECT transactionid, CASE WHEN amt > -1 THEN ln(1 + amt) END AS transactionamt_log,
       CASE WHEN amt >= 0 THEN sqrt(amt) END AS transactionamt_sqrt, amt - trunc(amt) AS transactionamt_decimal,
       length(text) AS amount_digits, (amt = trunc(amt))::int AS is_round_amount, (amt % 2 = 0)::int AS is_even_amount,
       (amt % 100 = 0)::int AS ends_with_00, (text LIKE '%99')::int AS ends_with_99,
       (text LIKE '%95')::int AS ends_with_95
FROM (SELECT *, {_to_decimal_string('amt')} AS text FROM {payments()})"""

AMOUNT_TIME_INTERACTIONS = f"""
SELECT transactionid, amt / (hour + 1) AS amt_per_hour, amt * hour AS amt_hour_interaction,
       if(day IN (5, 6), amt, 0) AS amt_weekend_ratio, if(day IN (5, 6), amt, 0) AS amt_weekend_interaction,
       if(hour >= 22 OR hour <= 6, amt, 0) AS amt_night_interaction,
       if(hour BETWEEN 9 AND 17, amt, 0) AS amt_business_interaction,
       floor(card1 / 1000) * amt AS card_family_amt_interaction
FROM {payments()}"""

DEVICE_FEATURES = f"""
SELECT transactionid, id_31 AS browser_type, id_33 AS screen_width, id_30 AS os_type,
       if(devicetype = 'mobile', 1, 0) AS is_mobile, if(devicetype = 'desktop', 1, 0) AS is_desktop,
       if(lower(id_31) IN ('chrome', 'safari', 'firefox', 'edge'), 1, 0) AS is_common_browser,
       0 AS is_common_resolution,
       if(id_30 LIKE '%Windows%', 1, 0) AS is_windows, if(id_30 LIKE '%iOS%', 1, 0) AS is_ios,
       if(id_30 LIKE '%Android%', 1, 0) AS is_android
FROM {merged('train')}"""

DEVICE_FEATURES_PARSED = f"""
SELECT transactionid, nullif(lower(split_part(trim(id_31, ' '), ' ', 1)), '') AS browser_name,
       if(browser_name IN ('chrome', 'safari', 'firefox', 'edge'), 1, 0) AS is_common_browser,
       CASE WHEN length(digits) BETWEEN 1 AND 9 THEN digits::int END AS screen_width,
       if(screen_width IN (1920, 1366, 1280, 1024), 1, 0) AS is_common_resolution
FROM (SELECT *, regexp_extract(trim(id_33, ' '), '^[0-9]*') AS digits FROM {merged('train')})"""

CATEGORICAL_COMBOS = f"""
SELECT transactionid, card1 || '_' || productcd AS card_product_combo, addr1 || '_' || addr2 AS addr_combo,
       p_emaildomain || '_' || r_emaildomain AS email_domains_combo, card1 || '_' || id_31 AS card_browser_combo,
       productcd || '_' || card4 AS productcd_card4_combo
FROM (SELECT transactionid, coalesce(COLUMNS('^(card[14]|productcd|._emaildomain|id_31)$')::varchar, 'nan'),
             coalesce({_to_decimal_string(f"({finite_or_null('addr1')})")}, 'nan') AS addr1,
             coalesce({_to_decimal_string(f"({finite_or_null('addr2')})")}, 'nan') AS addr2
      FROM {merged('train')})"""

MATCH_AND_DISTANCE_FEATURES = f"""
SELECT transactionid, if({finite_or_null('addr1')} = addr2, 0, 1) AS addr_mismatch,
       if(p_emaildomain = r_emaildomain, 1, 0) AS email_domain_match,
       near / nullif(far + 1e-6, 0) AS dist_ratio, near + far AS dist_sum, abs(near - far) AS dist_diff
FROM (SELECT *, {finite_or_null('dist1')} AS near, {finite_or_null('dist2')} AS far FROM train_transaction)"""
