-- Asset dimension: staged assets with business column names and the hashed ISIN as key.
WITH ws AS (
    -- The characters with the Unicode White_Space property.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
asset_files AS (
    SELECT file_id, account_id, file_name, landed_at,
           list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','), ['fdasst_asset_id', 'isin', 'asset_nm', 'asset_short_nm', 'stock_market_nm', 'asset_class_nm', 'asset_type_nm', 'asset_income_treatment_nm', 'asset_base_currency_cd']) AS header_ok
    FROM landed_files WHERE regexp_full_match(file_name, 'dim_asset\.csv')
),
asset_lines AS (
    SELECT DISTINCT l.* FROM fund_master l JOIN asset_files f ON l.file_id = f.file_id
),
asset_bad AS (
    SELECT DISTINCT file_id FROM asset_lines, ws WHERE fdasst_asset_id IS NOT NULL AND ((fdasst_asset_id IS NOT NULL AND (CASE WHEN regexp_full_match(trim(fdasst_asset_id, ws.w), '-?[0-9]+') THEN TRY_CAST(trim(fdasst_asset_id, ws.w) AS INTEGER) END) IS NULL))
),
asset_ok AS (
    SELECT * FROM asset_files WHERE header_ok AND file_id NOT IN (SELECT file_id FROM asset_bad)
),
asset_current AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY account_id, file_name ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM asset_ok WHERE account_id IS NOT NULL) WHERE rn = 1
),
latest AS (
    SELECT * FROM (
        SELECT l.*, row_number() OVER (PARTITION BY upper(trim(l.isin, ws.w))
                                       ORDER BY f.landed_at DESC, f.file_id DESC, l.line_id DESC) AS rn
        FROM asset_lines l JOIN asset_ok f ON l.file_id = f.file_id, ws
        WHERE l.fdasst_asset_id IS NOT NULL) WHERE rn = 1
),
staged AS (
    SELECT upper(trim(isin, ws.w)) AS isin, upper(trim(asset_nm, ws.w)) AS asset_name_txt, trim(asset_short_nm, ws.w) AS asset_display_name_txt,
           trim(stock_market_nm, ws.w) AS stock_market_name_txt, upper(trim(asset_class_nm, ws.w)) AS asset_class_cd,
           upper(trim(asset_type_nm, ws.w)) AS asset_type_cd, upper(trim(asset_income_treatment_nm, ws.w)) AS asset_income_treatment_cd,
           upper(trim(asset_base_currency_cd, ws.w)) AS asset_base_currency_cd
    FROM latest, ws
)
SELECT md5(coalesce(isin, '_dbt_utils_surrogate_key_null_')) AS asset_id, isin, asset_name_txt AS asset_name,
       asset_display_name_txt AS asset_display_name, stock_market_name_txt AS stock_exchange, asset_class_cd AS asset_class,
       asset_type_cd AS asset_type, asset_income_treatment_cd AS income_treatment, asset_base_currency_cd AS base_currency
FROM staged
