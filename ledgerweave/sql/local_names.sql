-- Distinct provider fund names per company from the trade ledger, with their key.
SELECT md5(coalesce(asset_local_name_txt, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(company_number_key, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(company_number_system_cd, '_dbt_utils_surrogate_key_null_')) AS asset_local_name_id,
       asset_local_name_txt, company_number_key, company_number_system_cd
FROM (SELECT DISTINCT asset_local_name_txt, company_number_key, company_number_system_cd FROM (
WITH ws AS (
    -- The characters with the Unicode White_Space property.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
plan_files AS (
    SELECT file_id, account_id, file_name, landed_at,
           list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','), ['Allocation date', 'Plan', 'Instrument type', 'Instrument', 'Contribution type', 'Strike price / Cost basis', 'Market price', 'Available from', 'Expiry date', 'Allocated quantity', 'Outstanding quantity', 'Available quantity', 'Estimated current outstanding value', 'Estimated current available value']) AS header_ok
    FROM landed_files WHERE regexp_full_match(file_name, 'share_plan_statement\.csv')
),
plan_lines AS (
    SELECT DISTINCT l.* FROM plan_allocations l JOIN plan_files f ON l.file_id = f.file_id
),
plan_bad AS (
    SELECT DISTINCT file_id FROM plan_lines, ws WHERE allocation_date IS NOT NULL AND ((allocation_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(allocation_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(allocation_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL) OR (available_from IS NOT NULL AND (CASE WHEN regexp_full_match(trim(available_from, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(available_from, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL) OR (expiry_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(expiry_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(expiry_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL) OR (cost_basis IS NOT NULL AND TRY_CAST(regexp_replace(trim(cost_basis, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (market_price IS NOT NULL AND TRY_CAST(regexp_replace(trim(market_price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (allocated_quantity IS NOT NULL AND TRY_CAST(regexp_replace(trim(allocated_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (outstanding_quantity IS NOT NULL AND TRY_CAST(regexp_replace(trim(outstanding_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (available_quantity IS NOT NULL AND TRY_CAST(regexp_replace(trim(available_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (outstanding_value IS NOT NULL AND TRY_CAST(regexp_replace(trim(outstanding_value, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (available_value IS NOT NULL AND TRY_CAST(regexp_replace(trim(available_value, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))
),
plan_ok AS (
    SELECT * FROM plan_files WHERE header_ok AND file_id NOT IN (SELECT file_id FROM plan_bad)
),
plan_current AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY account_id, file_name ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM plan_ok WHERE account_id IS NOT NULL) WHERE rn = 1
),
work_files AS (
    SELECT file_id, account_id, file_name, landed_at,
           list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','), ['Trade Date', 'Transaction Type', 'Fund name', 'Value', 'Traded Units', 'Trade Price', 'Switch No.']) AS header_ok
    FROM landed_files WHERE regexp_full_match(file_name, 'workplace_statement\.csv')
),
work_lines AS (
    SELECT DISTINCT l.* FROM workplace_lines l JOIN work_files f ON l.file_id = f.file_id
),
work_bad AS (
    SELECT DISTINCT file_id FROM work_lines, ws WHERE trade_date IS NOT NULL AND ((trade_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trade_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(trade_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL) OR (value IS NOT NULL AND TRY_CAST(regexp_replace(trim(value, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (traded_units IS NOT NULL AND TRY_CAST(regexp_replace(trim(traded_units, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (trade_price IS NOT NULL AND TRY_CAST(regexp_replace(trim(trade_price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))
),
work_ok AS (
    SELECT * FROM work_files WHERE header_ok AND file_id NOT IN (SELECT file_id FROM work_bad)
),
work_current AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY account_id, file_name ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM work_ok WHERE account_id IS NOT NULL) WHERE rn = 1
),
plat_files AS (
    SELECT file_id, account_id, file_name, landed_at,
           list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','), ['Date', 'InvestmentName', 'TransactionDetails', 'Quantity', 'Price', 'Cost']) AS header_ok
    FROM landed_files WHERE regexp_full_match(file_name, 'platform_.*_transactions_statement\.csv')
),
plat_lines AS (
    SELECT DISTINCT l.* FROM platform_trade_lines l JOIN plat_files f ON l.file_id = f.file_id
),
plat_bad AS (
    SELECT DISTINCT file_id FROM plat_lines, ws WHERE trade_date IS NOT NULL AND ((trade_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trade_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(trade_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL) OR (quantity IS NOT NULL AND TRY_CAST(regexp_replace(trim(quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (price IS NOT NULL AND TRY_CAST(regexp_replace(trim(price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (cost IS NOT NULL AND TRY_CAST(regexp_replace(trim(cost, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))
),
plat_ok AS (
    SELECT * FROM plat_files WHERE header_ok AND file_id NOT IN (SELECT file_id FROM plat_bad)
),
plat_current AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY account_id, file_name ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM plat_ok WHERE account_id IS NOT NULL) WHERE rn = 1
),
stamp AS (
    SELECT account_id, upper(trim(customer_email_txt, ws.w)) AS email, upper(trim(company_number_key, ws.w)) AS num,
           upper(trim(company_number_system_cd, ws.w)) AS sys, upper(trim(wrapper_key, ws.w)) AS wrap
    FROM accounts, ws
),
work_base AS (
    SELECT l.line_id, CASE WHEN regexp_full_match(trim(l.trade_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.trade_date, ws.w), '%d/%m/%Y') AS DATE) END AS dt, f.account_id, upper(trim(l.fund_name, ws.w)) AS name,
           upper(trim(l.transaction_type, ws.w)) AS t, TRY_CAST(regexp_replace(trim(l.traded_units, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS qty, TRY_CAST(regexp_replace(trim(l.trade_price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS price,
           CAST(CAST(TRY_CAST(regexp_replace(trim(l.traded_units, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) * CAST(TRY_CAST(regexp_replace(trim(l.trade_price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) AS DECIMAL(28,8)) AS amount
    FROM work_lines l JOIN work_files f ON l.file_id = f.file_id, ws
    WHERE l.trade_date IS NOT NULL AND l.file_id IN (SELECT file_id FROM work_current)
),
plat_base AS (
    SELECT l.line_id, CASE WHEN regexp_full_match(trim(l.trade_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.trade_date, ws.w), '%d/%m/%Y') AS DATE) END AS dt, f.account_id, upper(trim(l.investment_name, ws.w)) AS name,
           trim(l.transaction_details, ws.w) AS details, TRY_CAST(regexp_replace(trim(l.quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS qty, TRY_CAST(regexp_replace(trim(l.price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS price,
           CAST(TRY_CAST(regexp_replace(trim(l.cost, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(28,8)) AS amount
    FROM plat_lines l JOIN plat_files f ON l.file_id = f.file_id, ws
    WHERE l.trade_date IS NOT NULL AND l.file_id IN (SELECT file_id FROM plat_current)
),
rows AS (
    SELECT l.line_id, CASE WHEN regexp_full_match(trim(l.allocation_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.allocation_date, ws.w), '%d/%m/%Y') AS DATE) END AS dt, f.account_id,
           regexp_replace(upper(trim(l.plan, ws.w)), ' SIP$', '') AS name, 'BUY' AS otype, 'ASSET ACQUISITION' AS osub,
           trim(l.instrument, ws.w) AS details, TRY_CAST(regexp_replace(trim(l.allocated_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS qty, TRY_CAST(regexp_replace(trim(l.cost_basis, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS price,
           CAST(CAST(TRY_CAST(regexp_replace(trim(l.allocated_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) * CAST(TRY_CAST(regexp_replace(trim(l.cost_basis, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) AS DECIMAL(28,8)) AS amount
    FROM plan_lines l JOIN plan_files f ON l.file_id = f.file_id, ws
    WHERE l.allocation_date IS NOT NULL AND l.file_id IN (SELECT file_id FROM plan_current)
      AND upper(trim(l.contribution_type, ws.w)) = 'PURCHASE'
    UNION ALL
    SELECT line_id, dt, account_id, name,
           CASE WHEN t IN ('CONTRIBUTION', 'SWITCH IN') THEN 'BUY' WHEN t = 'SWITCH OUT' THEN 'SELL' ELSE 'UNDEFINED' END,
           CASE WHEN t = 'CONTRIBUTION' THEN 'ASSET ACQUISITION' WHEN starts_with(t, 'SWITCH') THEN t ELSE 'UNDEFINED' END,
           t || ' ' || name, qty, price, amount
    FROM work_base
    UNION ALL
    SELECT line_id, dt, account_id,
           CASE WHEN starts_with(name, 'LARKSPUR ') THEN name ELSE 'LARKSPUR ' || name END,
           CASE WHEN amount > 0 THEN 'BUY' WHEN amount < 0 THEN 'SELL' ELSE 'UNDEFINED' END,
           CASE WHEN contains(upper(details), 'FEE') OR contains(upper(details), 'SELL') OR contains(upper(details), 'SOLD')
                THEN 'ACCOUNT FEE' WHEN contains(upper(details), 'BOUGHT') THEN 'ASSET ACQUISITION' ELSE 'UNDEFINED' END,
           details, qty, price, amount
    FROM plat_base
)
SELECT r.line_id, r.dt AS transaction_dt, s.email AS customer_email_txt, s.num AS company_number_key,
       s.sys AS company_number_system_cd, s.wrap AS wrapper_key, r.name AS asset_local_name_txt,
       r.otype AS order_type_cd, r.osub AS order_subtype_cd, r.details AS transaction_details_txt,
       r.qty AS quantity_held_num, r.price AS market_unit_price_gbp_num, r.amount AS extended_transaction_amount_gbp_num,
       md5(coalesce(s.email, '_dbt_utils_surrogate_key_null_')) AS customer_id,
       md5(coalesce(s.num, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(s.sys, '_dbt_utils_surrogate_key_null_')) AS company_id,
       md5(coalesce(s.wrap, '_dbt_utils_surrogate_key_null_')) AS wrapper_id,
       md5('ORDER-' || coalesce(r.otype, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(r.osub, '_dbt_utils_surrogate_key_null_')) AS event_categorisation_id
FROM rows r LEFT JOIN stamp s ON r.account_id = s.account_id
) tl) d
