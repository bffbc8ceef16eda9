-- Consecutive distinct quote dates of an asset more than 7 days apart.
WITH ws AS (
    -- The characters with the Unicode White_Space property.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
files AS (
    SELECT file_id, landed_at,
           list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','),
                        ['quote_date_dt', 'isin', 'asset_price_GBP_amt']) AS header_ok
    FROM landed_files WHERE regexp_full_match(file_name, 'asset_quotations\.csv')
),
lines AS (
    SELECT DISTINCT l.* FROM fund_prices l JOIN files f ON l.file_id = f.file_id
),
bad AS (
    SELECT DISTINCT file_id FROM lines, ws
    WHERE quote_date_dt IS NOT NULL AND ((CASE WHEN regexp_full_match(trim(quote_date_dt, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(quote_date_dt, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL
          OR (asset_price_gbp_amt IS NOT NULL AND TRY_CAST(regexp_replace(trim(asset_price_gbp_amt, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))
),
latest AS (
    SELECT quotation_dt, isin, price FROM (
        SELECT CASE WHEN regexp_full_match(trim(l.quote_date_dt, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.quote_date_dt, ws.w), '%d/%m/%Y') AS DATE) END AS quotation_dt, upper(trim(l.isin, ws.w)) AS isin,
               TRY_CAST(regexp_replace(trim(l.asset_price_gbp_amt, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS price,
               row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(trim(l.quote_date_dt, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.quote_date_dt, ws.w), '%d/%m/%Y') AS DATE) END, upper(trim(l.isin, ws.w))
                                  ORDER BY f.landed_at DESC, f.file_id DESC, l.line_id DESC) AS rn
        FROM lines l JOIN files f ON l.file_id = f.file_id, ws
        WHERE l.quote_date_dt IS NOT NULL AND f.header_ok AND l.file_id NOT IN (SELECT file_id FROM bad))
    WHERE rn = 1
),
dates AS (
    SELECT DISTINCT md5(coalesce(isin, '_dbt_utils_surrogate_key_null_')) AS asset_id, quotation_dt AS d FROM latest
),
pairs AS (
    SELECT asset_id, d AS gap_start, lead(d) OVER (PARTITION BY asset_id ORDER BY d) AS gap_end FROM dates
)
SELECT asset_id, gap_start, gap_end, CAST(date_diff('day', gap_start, gap_end) AS INTEGER) AS days
FROM pairs WHERE gap_end IS NOT NULL AND date_diff('day', gap_start, gap_end) > 7
