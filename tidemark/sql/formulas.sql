-- The formulas of tidemark.functions for SQL. Times are counted from the epoch, so the session's
-- time zone never matters. A function may use those above it.

CREATE OR REPLACE TEMPORARY FUNCTION scale_amount(raw STRING, decimals INT)
RETURNS DECIMAL(37, 18)
COMMENT 'raw / 10^decimals, rounded half up; null unless raw is digits and the amount below 10^19'
RETURN CASE WHEN raw RLIKE r'\A[0-9]+\z' AND decimals BETWEEN 0 AND 255
    THEN try_cast(concat(raw, 'E-', CAST(decimals AS STRING)) AS DECIMAL(37, 18))
END;

CREATE OR REPLACE TEMPORARY FUNCTION canonical_address(address STRING)
RETURNS STRING
COMMENT '0x and the 40 digits in lower case, or null for any other text'
RETURN CASE WHEN address RLIKE r'\A(0[xX])?[0-9a-fA-F]{40}\z'
    THEN concat('0x', lower(right(address, 40)))
END;

CREATE OR REPLACE TEMPORARY FUNCTION day_bucket(instant TIMESTAMP_LTZ)
RETURNS TIMESTAMP_LTZ
COMMENT 'Start of the UTC day'
RETURN timestamp_micros(unix_micros(instant) - pmod(unix_micros(instant), 86400000000));

-- The first Monday came four days after the epoch.
CREATE OR REPLACE TEMPORARY FUNCTION week_bucket(instant TIMESTAMP_LTZ)
RETURNS TIMESTAMP_LTZ
COMMENT 'The Monday 00:00 UTC at or before the instant'
RETURN timestamp_micros(
    unix_micros(instant) - pmod(unix_micros(instant) - 4 * 86400000000, 7 * 86400000000)
);

CREATE OR REPLACE TEMPORARY FUNCTION days_between(earlier TIMESTAMP_LTZ, later TIMESTAMP_LTZ)
RETURNS INT
COMMENT 'The difference of two UTC dates'
RETURN (unix_micros(day_bucket(later)) - unix_micros(day_bucket(earlier))) DIV 86400000000;

CREATE OR REPLACE TEMPORARY FUNCTION hours_before(instant TIMESTAMP_LTZ, hours INT)
RETURNS TIMESTAMP_LTZ
COMMENT 'Elapsed hours earlier, which an interval is not across a clock change'
RETURN timestamp_micros(unix_micros(instant) - hours * 3600000000);

CREATE OR REPLACE TEMPORARY FUNCTION relative_change(
    current DECIMAL(37, 18), previous DECIMAL(37, 18)
)
RETURNS DOUBLE
COMMENT 'The exact change divided by the previous amount; null if that is 0'
RETURN try_divide(CAST(current - previous AS DOUBLE), CAST(previous AS DOUBLE));

CREATE OR REPLACE TEMPORARY FUNCTION change_percent(
    current DECIMAL(37, 18), previous DECIMAL(37, 18)
)
RETURNS DOUBLE
COMMENT 'Change in percent of the previous amount, or 0 if that is 0'
RETURN coalesce(relative_change(current, previous) * 100, 0D);

CREATE OR REPLACE TEMPORARY FUNCTION daily_avg_change(change DECIMAL(38, 18), days DOUBLE)
RETURNS DOUBLE
COMMENT 'Change per day, or 0 if no day has passed'
RETURN coalesce(try_divide(CAST(change AS DOUBLE), days), 0D);

-- A ratio of at most 5e-17 rounds to 0 at 16 places, so the balance counts as wiped out.
CREATE OR REPLACE TEMPORARY FUNCTION log_growth(current DECIMAL(37, 18), previous DECIMAL(37, 18))
RETURNS DOUBLE
COMMENT 'The logarithm of current / previous; null from 0, to nothing, or across a change of sign'
RETURN CASE
    WHEN relative_change(current, previous) > -0.5 THEN log1p(relative_change(current, previous))
    WHEN try_cast(try_cast(current AS DECIMAL(21, 18)) * 20000000000000000BD AS DECIMAL(37, 18))
        BETWEEN least(previous, 0BD) AND greatest(previous, 0BD) THEN NULL
    ELSE ln(try_divide(CAST(current AS DOUBLE), CAST(previous AS DOUBLE)))
END;

CREATE OR REPLACE TEMPORARY FUNCTION apy(
    current DECIMAL(37, 18), previous DECIMAL(37, 18), days DOUBLE
)
RETURNS DOUBLE
COMMENT 'Annual percentage yield; 0 where it is undefined or overflows'
RETURN coalesce(
    nullif(expm1(try_divide(log_growth(current, previous) * 365, days)) * 100, double('Infinity')),
    0D
);

-- An amount leaves a decimal no digits for a product, so its whole part and its fraction are
-- multiplied apart.
CREATE OR REPLACE TEMPORARY FUNCTION exact_product(amount DECIMAL(38, 18), times DECIMAL(17, 0))
RETURNS STRUCT<whole DECIMAL(38, 0), fraction DECIMAL(36, 18)>
COMMENT 'Two parts that add up to |amount| * times'
RETURN struct(
    if(amount < 0, -ceil(amount), floor(amount)) * times,
    CAST(abs(amount % 1BD) AS DECIMAL(18, 18)) * times
);

CREATE OR REPLACE TEMPORARY FUNCTION outweighs(
    one STRUCT<whole DECIMAL(38, 0), fraction DECIMAL(36, 18)>,
    other STRUCT<whole DECIMAL(38, 0), fraction DECIMAL(36, 18)>
)
RETURNS BOOLEAN
COMMENT 'Whether one exact product is strictly greater than the other'
RETURN coalesce(
    one.fraction - other.fraction > try_cast(other.whole - one.whole AS DECIMAL(20, 0)),
    one.whole > other.whole
);

CREATE OR REPLACE TEMPORARY FUNCTION moved_beyond(
    current DECIMAL(37, 18), previous DECIMAL(37, 18), percent DECIMAL(12, 6)
)
RETURNS BOOLEAN
COMMENT 'Whether an amount moved, either way, by strictly more than a percentage, decided exactly'
RETURN outweighs(
    exact_product(current - previous, 100000000), exact_product(previous, percent * 1000000)
);

-- Doubles find the whole hundredths, and an exact comparison decides whether to add one.
CREATE OR REPLACE TEMPORARY FUNCTION rounded_hundredths(
    change DECIMAL(38, 18), previous DECIMAL(37, 18), whole BIGINT
)
RETURNS BIGINT
COMMENT '|change / previous| in hundredths of a percent, given their whole part'
RETURN whole + int(NOT outweighs(
    exact_product(previous, try_cast(CAST(whole AS DECIMAL(19, 0)) * 2 + 1 AS DECIMAL(17, 0))),
    exact_product(change, 20000)
));

CREATE OR REPLACE TEMPORARY FUNCTION rounded_change_percent(
    current DECIMAL(37, 18), previous DECIMAL(37, 18)
)
RETURNS DOUBLE
COMMENT 'change_percent rounded half away from zero to 2 places, with ties decided exactly'
RETURN coalesce(
    int(signum(change_percent(current, previous))) * rounded_hundredths(
        current - previous,
        previous,
        try_cast(abs(change_percent(current, previous)) * 100 AS BIGINT)
    ) / 100,
    change_percent(current, previous)
);
