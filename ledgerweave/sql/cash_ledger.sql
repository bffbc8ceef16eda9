-- Cash ledger: share-plan allocations as deposits, workplace contributions split 75/25 into
-- employer and employee rows (switches single), and platform cash classified by sign and
-- ordered keywords, with pension rules for pension account kinds; surrogate keys added.
WITH ws AS (
    -- The characters with the Unicode White_Space property.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
wrap_files AS (
    SELECT file_id, account_id, file_name, landed_at,
           list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','), ['wrapper_key', 'wrapper_name_txt', 'wrapper_type_cd', 'wrapper_subtype_cd', 'tax_regime_uk_cd']) AS header_ok
    FROM landed_files WHERE regexp_full_match(file_name, 'dim_wrapper\.csv')
),
wrap_lines AS (
    SELECT DISTINCT l.* FROM account_kinds l JOIN wrap_files f ON l.file_id = f.file_id
),
wrap_bad AS (
    SELECT DISTINCT file_id FROM wrap_lines, ws WHERE wrapper_key IS NOT NULL AND (FALSE)
),
wrap_ok AS (
    SELECT * FROM wrap_files WHERE header_ok AND file_id NOT IN (SELECT file_id FROM wrap_bad)
),
wrap_current AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY account_id, file_name ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM wrap_ok WHERE account_id IS NOT NULL) WHERE rn = 1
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
cash_files AS (
    SELECT file_id, account_id, file_name, landed_at,
           list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','), ['Date', 'Details', 'Amount', 'Balance']) AS header_ok
    FROM landed_files WHERE regexp_full_match(file_name, 'platform_.*_cash_statement\.csv')
),
cash_lines AS (
    SELECT DISTINCT l.* FROM platform_cash_lines l JOIN cash_files f ON l.file_id = f.file_id
),
cash_bad AS (
    SELECT DISTINCT file_id FROM cash_lines, ws WHERE transfer_date IS NOT NULL AND ((transfer_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(transfer_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(transfer_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL) OR (amount IS NOT NULL AND TRY_CAST(regexp_replace(trim(amount, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (balance IS NOT NULL AND TRY_CAST(regexp_replace(trim(balance, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))
),
cash_ok AS (
    SELECT * FROM cash_files WHERE header_ok AND file_id NOT IN (SELECT file_id FROM cash_bad)
),
cash_current AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY account_id, file_name ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM cash_ok WHERE account_id IS NOT NULL) WHERE rn = 1
),
kinds AS (
    SELECT wkey, wtype FROM (
        SELECT upper(trim(l.wrapper_key, ws.w)) AS wkey, upper(trim(l.wrapper_type_cd, ws.w)) AS wtype,
               row_number() OVER (PARTITION BY upper(trim(l.wrapper_key, ws.w)) ORDER BY f.landed_at DESC, f.file_id DESC, l.line_id DESC) AS rn
        FROM wrap_lines l JOIN wrap_ok f ON l.file_id = f.file_id, ws
        WHERE l.wrapper_key IS NOT NULL) WHERE rn = 1
),
stamp AS (
    SELECT account_id, upper(trim(customer_email_txt, ws.w)) AS email, upper(trim(company_number_key, ws.w)) AS num,
           upper(trim(company_number_system_cd, ws.w)) AS sys, upper(trim(wrapper_key, ws.w)) AS wrap
    FROM accounts, ws
),
plan_rows AS (
    SELECT l.line_id, CASE WHEN regexp_full_match(trim(l.allocation_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.allocation_date, ws.w), '%d/%m/%Y') AS DATE) END AS dt, f.account_id, 'DEPOSIT' AS ttype,
           CASE upper(trim(l.contribution_type, ws.w)) WHEN 'PURCHASE' THEN 'NET CONTRIBUTION' WHEN 'DIVIDEND' THEN 'DIVIDEND'
                ELSE 'UNDEFINED' END AS sub,
           CAST(CAST(TRY_CAST(regexp_replace(trim(l.cost_basis, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) * CAST(TRY_CAST(regexp_replace(trim(l.allocated_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) AS DECIMAL(28,8)) AS amount
    FROM plan_lines l JOIN plan_files f ON l.file_id = f.file_id, ws
    WHERE l.allocation_date IS NOT NULL AND l.file_id IN (SELECT file_id FROM plan_current)
),
work_base AS (
    SELECT l.line_id, CASE WHEN regexp_full_match(trim(l.trade_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.trade_date, ws.w), '%d/%m/%Y') AS DATE) END AS dt, f.account_id, upper(trim(l.transaction_type, ws.w)) AS t,
           CAST(CAST(TRY_CAST(regexp_replace(trim(l.traded_units, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) * CAST(TRY_CAST(regexp_replace(trim(l.trade_price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS DECIMAL(19,4)) AS DECIMAL(28,8)) AS gross
    FROM work_lines l JOIN work_files f ON l.file_id = f.file_id, ws
    WHERE l.trade_date IS NOT NULL AND l.file_id IN (SELECT file_id FROM work_current)
),
work_rows AS (
    SELECT line_id, dt, account_id, 'SWITCH' AS ttype, t AS sub, gross AS amount FROM work_base WHERE starts_with(t, 'SWITCH')
    UNION ALL
    SELECT line_id, dt, account_id, 'DEPOSIT', 'EMPLOYER CONTRIBUTION', CAST(round(gross * 0.75, 4) AS DECIMAL(28,8))
    FROM work_base WHERE t = 'CONTRIBUTION'
    UNION ALL
    SELECT line_id, dt, account_id, 'DEPOSIT', 'NET CONTRIBUTION', CAST(round(gross * 0.25, 4) AS DECIMAL(28,8))
    FROM work_base WHERE t = 'CONTRIBUTION'
    UNION ALL
    SELECT line_id, dt, account_id, 'UNDEFINED', 'UNDEFINED', gross
    FROM work_base WHERE t IS NULL OR (NOT starts_with(t, 'SWITCH') AND t <> 'CONTRIBUTION')
),
cash_base AS (
    SELECT l.line_id, CASE WHEN regexp_full_match(trim(l.transfer_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(l.transfer_date, ws.w), '%d/%m/%Y') AS DATE) END AS dt, f.account_id, upper(trim(l.details, ws.w)) AS d,
           TRY_CAST(regexp_replace(trim(l.amount, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) AS amt, coalesce(k.wtype = 'PENSION', FALSE) AS pension
    FROM cash_lines l JOIN cash_files f ON l.file_id = f.file_id
         LEFT JOIN stamp s ON f.account_id = s.account_id LEFT JOIN kinds k ON s.wrap = k.wkey, ws
    WHERE l.transfer_date IS NOT NULL AND l.file_id IN (SELECT file_id FROM cash_current)
),
cash_rows AS (
    SELECT line_id, dt, account_id,
           CASE WHEN amt > 0 THEN 'DEPOSIT' WHEN amt < 0 THEN 'WITHDRAWAL' ELSE 'UNDEFINED' END AS ttype,
           CASE WHEN pension THEN CASE WHEN contains(d, 'TRANSFER IN') THEN 'TRANSFER IN' WHEN contains(d, 'BOUGHT') THEN 'PURCHASE' WHEN contains(d, 'TAX RELIEF') THEN 'TAX RELIEF' WHEN contains(d, 'PENSION CONTRIBUTION') THEN 'NET CONTRIBUTION' WHEN contains(d, 'INTEREST') THEN 'CASH ACCOUNT INTEREST' WHEN contains(d, 'FEE') OR contains(d, 'SELL') OR contains(d, 'SOLD') THEN 'ACCOUNT FEE' WHEN contains(d, 'DIVIDEND') THEN 'DIVIDEND' WHEN contains(d, 'WITHDRAWAL') THEN 'PAYMENT' ELSE 'UNDEFINED' END ELSE CASE WHEN contains(d, 'FEE') THEN 'ACCOUNT FEE' WHEN contains(d, 'DEPOSIT') THEN 'NET CONTRIBUTION' WHEN contains(d, 'BOUGHT') THEN 'PURCHASE' WHEN contains(d, 'INTEREST') THEN 'CASH ACCOUNT INTEREST' WHEN contains(d, 'DIVIDEND') THEN 'DIVIDEND' WHEN contains(d, 'SELL') OR contains(d, 'SOLD') THEN 'ACCOUNT FEE' WHEN contains(d, 'WITHDRAWAL') THEN 'PAYMENT' ELSE 'UNDEFINED' END END AS sub,
           CAST(amt AS DECIMAL(28,8)) AS amount
    FROM cash_base
),
rows AS (
    SELECT 'plan_allocations' AS source_table, * FROM plan_rows UNION ALL SELECT 'workplace_lines', * FROM work_rows
    UNION ALL SELECT 'platform_cash_lines', * FROM cash_rows
)
SELECT r.source_table, r.line_id, r.dt AS transfer_dt, s.email AS customer_email_txt, s.num AS company_number_key,
       s.sys AS company_number_system_cd, s.wrap AS wrapper_key, r.ttype AS transfer_type_cd,
       r.sub AS transfer_subtype_cd, r.amount AS transfer_amount_gbp_num,
       md5(coalesce(s.email, '_dbt_utils_surrogate_key_null_')) AS customer_id,
       md5(coalesce(s.num, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(s.sys, '_dbt_utils_surrogate_key_null_')) AS company_id,
       md5(coalesce(s.wrap, '_dbt_utils_surrogate_key_null_')) AS wrapper_id,
       md5('TRANSFER-' || coalesce(r.ttype, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(r.sub, '_dbt_utils_surrogate_key_null_')) AS event_categorisation_id
FROM rows r LEFT JOIN stamp s ON r.account_id = s.account_id
