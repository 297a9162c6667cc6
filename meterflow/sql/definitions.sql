WITH fuel_map(code, fuel) AS (
    VALUES ('HYDRO', 'Hydro'), ('HYD', 'Hydro'), ('GEO', 'Geothermal'),
        ('GEOTHERMAL', 'Geothermal'), ('GAS', 'Gas'), ('WIND', 'Wind'), ('COAL', 'Coal'),
        ('SOLAR', 'Solar'), ('SOL', 'Solar'), ('DIESEL', 'Diesel'), ('WOOD', 'Wood'),
        ('ELE', 'Battery')
),
renewables(fuel) AS (VALUES ('Hydro'), ('Geothermal'), ('Wind'), ('Solar')),

-- The published files and their data lines, split into fields.
file_versions AS (
    SELECT *,
        row_number() OVER (PARTITION BY file_name ORDER BY published_at, file_id) AS version_no,
        count(*) OVER (PARTITION BY file_name) AS versions
    FROM source_files
    WHERE ends_with(file_name, '_Generation_MD.csv')
),
split_lines AS (
    SELECT *, list_resize([
        nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ], 57) AS fields
    FROM file_lines JOIN file_versions USING (file_id)
    WHERE line_no <> 1 AND line_text <> ''
),
csv_lines AS (
    SELECT *,
        list_position([
            regexp_full_match(coalesce(n, ''), '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            FOR n IN numbers
        ], false) AS first_bad_period,
        [try_cast(n AS DOUBLE) FOR n IN numbers] AS cells
    FROM (
        SELECT *,
            [regexp_replace(f, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR f IN fields[8:57]]
                AS numbers
        FROM split_lines
    )
),

-- Wide rows of both origins, with their date, fuel type and valid readings.
wide_rows AS (
    SELECT 'raw' AS origin, file_name, landed_at, 1 AS version_no, 1 AS versions,
        NULL AS line_text, NULL AS first_bad_period,
        site_code, poc_code, nwk_code, gen_code, fuel_code, tech_code, trading_date AS date_text,
        list_value(*COLUMNS('^tp\d+$')) AS cells
    FROM generation_raw
    UNION ALL
    SELECT 'csv', file_name, published_at, version_no, versions, line_text, first_bad_period,
        fields[1], fields[2], fields[3], fields[4], fields[5], fields[6], fields[7], cells
    FROM csv_lines
),
typed_rows AS (
    SELECT *,
        try_cast(regexp_extract(
            date_text, '^[\s\v\x85\pZ]*(\d{4}-\d\d-\d\d)[\s\v\x85\pZ]*$', 1
        ) AS DATE) AS trading_date,
        strftime(trading_date, '%Y%m') AS trading_month,
        coalesce(fuel, 'Unknown') AS fuel_type,
        [c FOR c IN cells IF isfinite(c) AND c >= 0] AS valid
    FROM (
        SELECT *,
            upper(regexp_replace(
                coalesce(fuel_code, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
            )) AS code
        FROM wide_rows
    ) LEFT JOIN fuel_map USING (code)
),
raw_rows AS (SELECT * FROM typed_rows WHERE origin = 'raw'),
csv_rows AS (SELECT * FROM typed_rows WHERE origin = 'csv'),
wide_readings AS (
    SELECT * FROM (
        SELECT origin, file_name, landed_at, site_code, poc_code, nwk_code, gen_code, tech_code,
            trading_date, unnest(range(1, 51))::INT AS trading_period,
            unnest(cells) AS generation_kwh, fuel_type, trading_month
        FROM typed_rows
        WHERE trading_date IS NOT NULL AND first_bad_period IS NULL AND version_no = 1
    )
    WHERE isfinite(generation_kwh) AND generation_kwh >= 0
),
raw_staged AS (SELECT * FROM wide_readings WHERE origin = 'raw'),
csv_staged AS (SELECT * FROM wide_readings WHERE origin = 'csv'),

-- The corrections, each with the sorted list of the checks that it fails.
checked_corrections AS (
    SELECT *, list_sort([c FOR c IN [
        if(trading_date IS NULL, 'trading_date:not_null', NULL),
        if(trading_period IS NULL, 'trading_period:not_null', NULL),
        if(gen_code IS NULL, 'gen_code:not_null', NULL),
        if(fuel_type IS NULL, 'fuel_type:not_null', NULL),
        if(generation_kwh IS NULL, 'generation_kwh:not_null', NULL),
        if(trading_month IS NULL, 'trading_month:not_null', NULL),
        if(trading_period < 1, 'trading_period:min', NULL),
        if(trading_period > 50, 'trading_period:max', NULL),
        if(generation_kwh < 0 OR isnan(generation_kwh), 'generation_kwh:non_negative', NULL),
        if(fuel_type NOT IN ('Hydro', 'Geothermal', 'Gas', 'Wind', 'Coal', 'Solar', 'Diesel',
            'Wood', 'Battery', 'Unknown'), 'fuel_type:accepted_values', NULL)
    ] IF c IS NOT NULL]) AS failed
    FROM reading_corrections
),

-- The facts of each source of readings.
all_facts AS (
    SELECT *, md5(trading_date || '|' || trading_period || '|' || gen_code) AS generation_id,
        if(fuel_type IN (FROM renewables), generation_kwh, 0) AS renewable_kwh,
        year(trading_date)::INT AS trading_year,
        ['Summer', 'Summer', 'Autumn', 'Autumn', 'Autumn', 'Winter', 'Winter', 'Winter',
            'Spring', 'Spring', 'Spring', 'Summer'][month(trading_date)] AS season
    FROM (
        SELECT 'staged' AS origin, * FROM staged_readings
        UNION ALL BY NAME SELECT * FROM wide_readings
        UNION ALL BY NAME SELECT 'late' AS origin, * FROM checked_corrections WHERE failed = []
    )
    QUALIFY row_number() OVER (
        PARTITION BY origin, trading_date, trading_period, gen_code
        ORDER BY generation_kwh DESC, fuel_type, site_code NULLS LAST, tech_code NULLS LAST
    ) = 1
),
facts AS (SELECT * FROM all_facts WHERE origin = 'staged'),
raw_facts AS (SELECT * FROM all_facts WHERE origin = 'raw'),
csv_facts AS (SELECT * FROM all_facts WHERE origin = 'csv'),
late_facts AS (SELECT * FROM all_facts WHERE origin = 'late'),

-- Each unit's state on each of its dates, and on its last.
day_states AS (
    SELECT origin, gen_code, trading_date, site_code, fuel_type, tech_code
    FROM (SELECT 'staged' AS origin, * FROM staged_readings UNION ALL BY NAME FROM raw_staged)
    WHERE gen_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, gen_code, trading_date
        ORDER BY trading_period DESC, fuel_type, site_code NULLS LAST, tech_code NULLS LAST
    ) = 1
),
last_states AS (
    SELECT *, min(trading_date) OVER (PARTITION BY origin, gen_code) AS first_date
    FROM day_states
    QUALIFY trading_date = max(trading_date) OVER (PARTITION BY origin, gen_code)
),
plants AS (SELECT * FROM last_states WHERE origin = 'staged'),
raw_plants AS (SELECT * FROM last_states WHERE origin = 'raw'),

-- The facts within their day's length, each with the period that follows it.
timed_facts AS (
    SELECT *,
        CASE
            WHEN isodow(trading_date) = 7 AND month(trading_date) = 4 AND day(trading_date) <= 7
                THEN 50
            WHEN isodow(trading_date) = 7 AND month(trading_date) = 9 AND day(trading_date) >= 24
                THEN 46
            ELSE 48
        END AS day_length,
        if(trading_period = day_length, trading_date + 1, trading_date) AS next_date,
        if(trading_period = day_length, 1, trading_period + 1) AS next_period
    FROM all_facts
    WHERE trading_period <= day_length
)
