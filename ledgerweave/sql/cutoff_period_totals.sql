-- Units and amounts per statement period ending on the 28th.
SELECT CASE WHEN day(d) <= 28 THEN make_date(year(d), month(d), 28)
            ELSE CAST(make_date(year(d), month(d), 28) + INTERVAL 1 MONTH AS DATE) END AS period_end,
       customer_id, wrapper_id, asset_id,
       CAST(sum(CAST(quantity_held AS DECIMAL(28,8))) AS DECIMAL(38,8)) AS quantity,
       CAST(sum(transaction_amount_gbp) AS DECIMAL(38,8)) AS amount_gbp
FROM (SELECT *, CAST(strptime(CAST(transaction_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM (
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
assets AS (
    SELECT md5(isin_f) AS asset_id, name_f AS asset_name_txt FROM (
        SELECT upper(trim(l.isin, ws.w)) AS isin_f, upper(trim(l.asset_nm, ws.w)) AS name_f,
               row_number() OVER (PARTITION BY upper(trim(l.isin, ws.w)) ORDER BY f.landed_at DESC, f.file_id DESC, l.line_id DESC) AS rn
        FROM asset_lines l JOIN asset_ok f ON l.file_id = f.file_id, ws
        WHERE l.fdasst_asset_id IS NOT NULL) WHERE rn = 1
),
stamp AS (
    SELECT account_id, upper(trim(customer_email_txt, ws.w)) AS email, upper(trim(company_number_key, ws.w)) AS num,
           upper(trim(company_number_system_cd, ws.w)) AS sys, upper(trim(wrapper_key, ws.w)) AS wrap
    FROM accounts, ws
),
trades AS (
    SELECT l.line_id, CASE WHEN regexp_full_match(trim(l.allocation_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.allocation_date, ws.w), '%d/%m/%Y') AS DATE) END AS dt, f.account_id,
           regexp_replace(upper(trim(l.plan, ws.w)), ' SIP$', '') AS name,
           TRY_CAST(regexp_replace(trim(l.allocated_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS qty,
           CAST(CAST(TRY_CAST(regexp_replace(trim(l.allocated_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) * CAST(TRY_CAST(regexp_replace(trim(l.cost_basis, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) AS DECIMAL(28,8)) AS amount
    FROM plan_lines l JOIN plan_files f ON l.file_id = f.file_id, ws
    WHERE l.allocation_date IS NOT NULL AND l.file_id IN (SELECT file_id FROM plan_current)
      AND upper(trim(l.contribution_type, ws.w)) = 'PURCHASE'
    UNION ALL
    SELECT l.line_id, CASE WHEN regexp_full_match(trim(l.trade_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.trade_date, ws.w), '%d/%m/%Y') AS DATE) END, f.account_id, upper(trim(l.fund_name, ws.w)),
           TRY_CAST(regexp_replace(trim(l.traded_units, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)),
           CAST(CAST(TRY_CAST(regexp_replace(trim(l.traded_units, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) * CAST(TRY_CAST(regexp_replace(trim(l.trade_price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) AS DECIMAL(28,8))
    FROM work_lines l JOIN work_files f ON l.file_id = f.file_id, ws
    WHERE l.trade_date IS NOT NULL AND l.file_id IN (SELECT file_id FROM work_current)
    UNION ALL
    SELECT l.line_id, CASE WHEN regexp_full_match(trim(l.trade_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.trade_date, ws.w), '%d/%m/%Y') AS DATE) END, f.account_id,
           CASE WHEN starts_with(upper(trim(l.investment_name, ws.w)), 'LARKSPUR ') THEN upper(trim(l.investment_name, ws.w))
                ELSE 'LARKSPUR ' || upper(trim(l.investment_name, ws.w)) END,
           TRY_CAST(regexp_replace(trim(l.quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)), CAST(TRY_CAST(regexp_replace(trim(l.cost, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(28,8))
    FROM plat_lines l JOIN plat_files f ON l.file_id = f.file_id, ws
    WHERE l.trade_date IS NOT NULL AND l.file_id IN (SELECT file_id FROM plat_current)
),
stamped AS (
    SELECT t.*, s.email, s.num, s.sys, s.wrap FROM trades t LEFT JOIN stamp s ON t.account_id = s.account_id
),
names AS (
    SELECT DISTINCT name, num, sys FROM stamped WHERE name IS NOT NULL
),
best AS (
    SELECT name, num, sys, asset_id FROM (
        SELECT n.name, n.num, n.sys, a.asset_id,
               row_number() OVER (PARTITION BY n.name, n.num, n.sys
                                  ORDER BY round(jaro_winkler_similarity(n.name, a.asset_name_txt), 9) DESC, a.asset_id) AS rn
        FROM names n CROSS JOIN assets a
        WHERE round(jaro_winkler_similarity(n.name, a.asset_name_txt), 9) > 0.7) WHERE rn = 1
)
SELECT s.line_id, CAST(year(s.dt) * 10000 + month(s.dt) * 100 + day(s.dt) AS INTEGER) AS transaction_date_key,
       md5(coalesce(s.email, '_dbt_utils_surrogate_key_null_')) AS customer_id, md5(coalesce(s.num, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(s.sys, '_dbt_utils_surrogate_key_null_')) AS company_id,
       md5(coalesce(s.wrap, '_dbt_utils_surrogate_key_null_')) AS wrapper_id, b.asset_id, s.qty AS quantity_held, s.amount AS transaction_amount_gbp
FROM stamped s LEFT JOIN best b ON s.name = b.name AND s.num IS NOT DISTINCT FROM b.num AND s.sys IS NOT DISTINCT FROM b.sys
) f) x
GROUP BY ALL
