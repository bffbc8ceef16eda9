-- Typed-load report per landed file: distinct lines, lines dropped by the guard, lines loaded,
-- and LOADED or REJECTED with the first failing rule (header contract, then date, money and
-- integer conversion of kept lines).
WITH ws AS (
    -- The characters with the Unicode White_Space property.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
fmt AS (
    SELECT file_id, file_name, idx,
           idx IS NOT NULL AND list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','),
                                            CASE idx WHEN 0 THEN ['quote_date_dt', 'isin', 'asset_price_GBP_amt'] WHEN 1 THEN ['fdasst_asset_id', 'isin', 'asset_nm', 'asset_short_nm', 'stock_market_nm', 'asset_class_nm', 'asset_type_nm', 'asset_income_treatment_nm', 'asset_base_currency_cd'] WHEN 2 THEN ['company_number_key', 'company_number_system_cd', 'company_country_cd', 'firm_register_number', 'company_name_txt', 'company_shortname_txt'] WHEN 3 THEN ['customer_email_txt', 'customer_firstname', 'customer_lastname'] WHEN 4 THEN ['wrapper_key', 'wrapper_name_txt', 'wrapper_type_cd', 'wrapper_subtype_cd', 'tax_regime_uk_cd'] WHEN 5 THEN ['Allocation date', 'Plan', 'Instrument type', 'Instrument', 'Contribution type', 'Strike price / Cost basis', 'Market price', 'Available from', 'Expiry date', 'Allocated quantity', 'Outstanding quantity', 'Available quantity', 'Estimated current outstanding value', 'Estimated current available value'] WHEN 6 THEN ['Trade Date', 'Transaction Type', 'Fund name', 'Value', 'Traded Units', 'Trade Price', 'Switch No.'] WHEN 7 THEN ['Date', 'Details', 'Amount', 'Balance'] WHEN 8 THEN ['Date', 'InvestmentName', 'TransactionDetails', 'Quantity', 'Price', 'Cost'] END) AS header_ok
    FROM (SELECT *, CASE WHEN regexp_full_match(file_name, 'asset_quotations\.csv') THEN 0 WHEN regexp_full_match(file_name, 'dim_asset\.csv') THEN 1 WHEN regexp_full_match(file_name, 'dim_company\.csv') THEN 2 WHEN regexp_full_match(file_name, 'dim_customer\.csv') THEN 3 WHEN regexp_full_match(file_name, 'dim_wrapper\.csv') THEN 4 WHEN regexp_full_match(file_name, 'share_plan_statement\.csv') THEN 5 WHEN regexp_full_match(file_name, 'workplace_statement\.csv') THEN 6 WHEN regexp_full_match(file_name, 'platform_.*_cash_statement\.csv') THEN 7 WHEN regexp_full_match(file_name, 'platform_.*_transactions_statement\.csv') THEN 8 END AS idx FROM landed_files)
),
f0_lines AS (
    SELECT DISTINCT line_id, file_id, quote_date_dt, isin, asset_price_gbp_amt FROM fund_prices
    WHERE file_id IN (SELECT file_id FROM fmt WHERE idx = 0)
),
f0_stats AS (
    SELECT file_id, count(*) AS rows_in, count(*) FILTER (WHERE quote_date_dt IS NULL) AS rows_guarded,
           bool_or(quote_date_dt IS NOT NULL AND ((quote_date_dt IS NOT NULL AND (CASE WHEN regexp_full_match(trim(quote_date_dt, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(quote_date_dt, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL))) AS bad_date,
           bool_or(quote_date_dt IS NOT NULL AND ((asset_price_gbp_amt IS NOT NULL AND TRY_CAST(regexp_replace(trim(asset_price_gbp_amt, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))) AS bad_money,
           bool_or(quote_date_dt IS NOT NULL AND (FALSE)) AS bad_int
    FROM f0_lines, ws GROUP BY file_id
),
f1_lines AS (
    SELECT DISTINCT line_id, file_id, fdasst_asset_id, isin, asset_nm, asset_short_nm, stock_market_nm, asset_class_nm, asset_type_nm, asset_income_treatment_nm, asset_base_currency_cd FROM fund_master
    WHERE file_id IN (SELECT file_id FROM fmt WHERE idx = 1)
),
f1_stats AS (
    SELECT file_id, count(*) AS rows_in, count(*) FILTER (WHERE fdasst_asset_id IS NULL) AS rows_guarded,
           bool_or(fdasst_asset_id IS NOT NULL AND (FALSE)) AS bad_date,
           bool_or(fdasst_asset_id IS NOT NULL AND (FALSE)) AS bad_money,
           bool_or(fdasst_asset_id IS NOT NULL AND ((fdasst_asset_id IS NOT NULL AND (CASE WHEN regexp_full_match(trim(fdasst_asset_id, ws.w), '-?[0-9]+') THEN TRY_CAST(trim(fdasst_asset_id, ws.w) AS INTEGER) END) IS NULL))) AS bad_int
    FROM f1_lines, ws GROUP BY file_id
),
f2_lines AS (
    SELECT DISTINCT line_id, file_id, company_number_key, company_number_system_cd, company_country_cd, firm_register_number, company_name_txt, company_shortname_txt FROM providers
    WHERE file_id IN (SELECT file_id FROM fmt WHERE idx = 2)
),
f2_stats AS (
    SELECT file_id, count(*) AS rows_in, count(*) FILTER (WHERE company_number_key IS NULL) AS rows_guarded,
           bool_or(company_number_key IS NOT NULL AND (FALSE)) AS bad_date,
           bool_or(company_number_key IS NOT NULL AND (FALSE)) AS bad_money,
           bool_or(company_number_key IS NOT NULL AND (FALSE)) AS bad_int
    FROM f2_lines, ws GROUP BY file_id
),
f3_lines AS (
    SELECT DISTINCT line_id, file_id, customer_email_txt, customer_firstname, customer_lastname FROM investors
    WHERE file_id IN (SELECT file_id FROM fmt WHERE idx = 3)
),
f3_stats AS (
    SELECT file_id, count(*) AS rows_in, count(*) FILTER (WHERE customer_email_txt IS NULL) AS rows_guarded,
           bool_or(customer_email_txt IS NOT NULL AND (FALSE)) AS bad_date,
           bool_or(customer_email_txt IS NOT NULL AND (FALSE)) AS bad_money,
           bool_or(customer_email_txt IS NOT NULL AND (FALSE)) AS bad_int
    FROM f3_lines, ws GROUP BY file_id
),
f4_lines AS (
    SELECT DISTINCT line_id, file_id, wrapper_key, wrapper_name_txt, wrapper_type_cd, wrapper_subtype_cd, tax_regime_uk_cd FROM account_kinds
    WHERE file_id IN (SELECT file_id FROM fmt WHERE idx = 4)
),
f4_stats AS (
    SELECT file_id, count(*) AS rows_in, count(*) FILTER (WHERE wrapper_key IS NULL) AS rows_guarded,
           bool_or(wrapper_key IS NOT NULL AND (FALSE)) AS bad_date,
           bool_or(wrapper_key IS NOT NULL AND (FALSE)) AS bad_money,
           bool_or(wrapper_key IS NOT NULL AND (FALSE)) AS bad_int
    FROM f4_lines, ws GROUP BY file_id
),
f5_lines AS (
    SELECT DISTINCT line_id, file_id, allocation_date, plan, instrument_type, instrument, contribution_type, cost_basis, market_price, available_from, expiry_date, allocated_quantity, outstanding_quantity, available_quantity, outstanding_value, available_value FROM plan_allocations
    WHERE file_id IN (SELECT file_id FROM fmt WHERE idx = 5)
),
f5_stats AS (
    SELECT file_id, count(*) AS rows_in, count(*) FILTER (WHERE allocation_date IS NULL) AS rows_guarded,
           bool_or(allocation_date IS NOT NULL AND ((allocation_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(allocation_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(allocation_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL) OR (available_from IS NOT NULL AND (CASE WHEN regexp_full_match(trim(available_from, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(available_from, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL) OR (expiry_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(expiry_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(expiry_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL))) AS bad_date,
           bool_or(allocation_date IS NOT NULL AND ((cost_basis IS NOT NULL AND TRY_CAST(regexp_replace(trim(cost_basis, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (market_price IS NOT NULL AND TRY_CAST(regexp_replace(trim(market_price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (allocated_quantity IS NOT NULL AND TRY_CAST(regexp_replace(trim(allocated_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (outstanding_quantity IS NOT NULL AND TRY_CAST(regexp_replace(trim(outstanding_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (available_quantity IS NOT NULL AND TRY_CAST(regexp_replace(trim(available_quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (outstanding_value IS NOT NULL AND TRY_CAST(regexp_replace(trim(outstanding_value, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (available_value IS NOT NULL AND TRY_CAST(regexp_replace(trim(available_value, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))) AS bad_money,
           bool_or(allocation_date IS NOT NULL AND (FALSE)) AS bad_int
    FROM f5_lines, ws GROUP BY file_id
),
f6_lines AS (
    SELECT DISTINCT line_id, file_id, trade_date, transaction_type, fund_name, value, traded_units, trade_price FROM workplace_lines
    WHERE file_id IN (SELECT file_id FROM fmt WHERE idx = 6)
),
f6_stats AS (
    SELECT file_id, count(*) AS rows_in, count(*) FILTER (WHERE trade_date IS NULL) AS rows_guarded,
           bool_or(trade_date IS NOT NULL AND ((trade_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trade_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(trade_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL))) AS bad_date,
           bool_or(trade_date IS NOT NULL AND ((value IS NOT NULL AND TRY_CAST(regexp_replace(trim(value, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (traded_units IS NOT NULL AND TRY_CAST(regexp_replace(trim(traded_units, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (trade_price IS NOT NULL AND TRY_CAST(regexp_replace(trim(trade_price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))) AS bad_money,
           bool_or(trade_date IS NOT NULL AND (FALSE)) AS bad_int
    FROM f6_lines, ws GROUP BY file_id
),
f7_lines AS (
    SELECT DISTINCT line_id, file_id, transfer_date, details, amount, balance FROM platform_cash_lines
    WHERE file_id IN (SELECT file_id FROM fmt WHERE idx = 7)
),
f7_stats AS (
    SELECT file_id, count(*) AS rows_in, count(*) FILTER (WHERE transfer_date IS NULL) AS rows_guarded,
           bool_or(transfer_date IS NOT NULL AND ((transfer_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(transfer_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(transfer_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL))) AS bad_date,
           bool_or(transfer_date IS NOT NULL AND ((amount IS NOT NULL AND TRY_CAST(regexp_replace(trim(amount, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (balance IS NOT NULL AND TRY_CAST(regexp_replace(trim(balance, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))) AS bad_money,
           bool_or(transfer_date IS NOT NULL AND (FALSE)) AS bad_int
    FROM f7_lines, ws GROUP BY file_id
),
f8_lines AS (
    SELECT DISTINCT line_id, file_id, trade_date, investment_name, transaction_details, quantity, price, cost FROM platform_trade_lines
    WHERE file_id IN (SELECT file_id FROM fmt WHERE idx = 8)
),
f8_stats AS (
    SELECT file_id, count(*) AS rows_in, count(*) FILTER (WHERE trade_date IS NULL) AS rows_guarded,
           bool_or(trade_date IS NOT NULL AND ((trade_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(trade_date, ws.w), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(trade_date, ws.w), '%d/%m/%Y') AS DATE) END) IS NULL))) AS bad_date,
           bool_or(trade_date IS NOT NULL AND ((quantity IS NOT NULL AND TRY_CAST(regexp_replace(trim(quantity, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (price IS NOT NULL AND TRY_CAST(regexp_replace(trim(price, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL) OR (cost IS NOT NULL AND TRY_CAST(regexp_replace(trim(cost, ws.w), '[^0-9.\-]', '', 'g') AS DECIMAL(18,4)) IS NULL))) AS bad_money,
           bool_or(trade_date IS NOT NULL AND (FALSE)) AS bad_int
    FROM f8_lines, ws GROUP BY file_id
),
stats AS (
    SELECT * FROM f0_stats
    UNION ALL SELECT * FROM f1_stats
    UNION ALL SELECT * FROM f2_stats
    UNION ALL SELECT * FROM f3_stats
    UNION ALL SELECT * FROM f4_stats
    UNION ALL SELECT * FROM f5_stats
    UNION ALL SELECT * FROM f6_stats
    UNION ALL SELECT * FROM f7_stats
    UNION ALL SELECT * FROM f8_stats
),
judged AS (
    SELECT f.file_id, f.file_name, coalesce(s.rows_in, 0) AS rows_in, coalesce(s.rows_guarded, 0) AS rows_guarded,
           CASE WHEN NOT f.header_ok THEN 'CONTRACT' WHEN coalesce(s.bad_date, FALSE) THEN 'DATE'
                WHEN coalesce(s.bad_money, FALSE) THEN 'MONEY' WHEN coalesce(s.bad_int, FALSE) THEN 'INTEGER' END AS reason
    FROM fmt f LEFT JOIN stats s ON f.file_id = s.file_id
)
SELECT file_id, file_name, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_guarded AS BIGINT) AS rows_guarded,
       CAST(CASE WHEN reason IS NULL THEN rows_in - rows_guarded ELSE 0 END AS BIGINT) AS rows_loaded,
       CASE WHEN reason IS NULL THEN 'LOADED' ELSE 'REJECTED' END AS status, reason
FROM judged
