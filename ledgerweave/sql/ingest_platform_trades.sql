-- Bronze platform trade lines: kept lines of accepted platform trade statement files.
-- A file is accepted when its header holds every standard column and no kept line has a
-- date or money value that fails to convert; replayed lines (identical rows) count once.
WITH ws AS (
    -- The characters with the Unicode White_Space property.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
files AS (
    SELECT file_id, account_id,
           list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','),
                        ['Date', 'InvestmentName', 'TransactionDetails', 'Quantity', 'Price', 'Cost']) AS header_ok
    FROM landed_files
    WHERE regexp_full_match(file_name, 'platform_.*_transactions_statement\.csv')
),
lines AS (
    SELECT DISTINCT l.line_id, l.file_id, l.trade_date, l.investment_name, l.transaction_details,
           l.quantity, l.price, l.cost
    FROM platform_trade_lines l JOIN files f ON l.file_id = f.file_id
),
stripped AS (
    SELECT l.line_id, l.file_id, l.trade_date IS NULL AS guarded,
           trim(l.trade_date, ws.w) AS d, trim(l.investment_name, ws.w) AS asset_name_txt,
           trim(l.transaction_details, ws.w) AS trade_details_txt,
           l.quantity AS q_raw, l.price AS p_raw, l.cost AS c_raw,
           regexp_replace(trim(l.quantity, ws.w), '[^0-9.\-]', '', 'g') AS q,
           regexp_replace(trim(l.price, ws.w), '[^0-9.\-]', '', 'g') AS p,
           regexp_replace(trim(l.cost, ws.w), '[^0-9.\-]', '', 'g') AS c
    FROM lines l, ws
),
typed AS (
    SELECT line_id, file_id, guarded, asset_name_txt, trade_details_txt,
           CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END AS trade_date,
           d,
           TRY_CAST(q AS DECIMAL(18,4)) AS trade_quantity_num, q_raw,
           TRY_CAST(p AS DECIMAL(18,4)) AS trade_unit_price_num, p_raw,
           TRY_CAST(c AS DECIMAL(18,4)) AS trade_amount_gbp_num, c_raw
    FROM stripped
),
bad AS (
    SELECT DISTINCT file_id FROM typed
    WHERE NOT guarded AND (
        (d IS NOT NULL AND trade_date IS NULL)
        OR (q_raw IS NOT NULL AND trade_quantity_num IS NULL)
        OR (p_raw IS NOT NULL AND trade_unit_price_num IS NULL)
        OR (c_raw IS NOT NULL AND trade_amount_gbp_num IS NULL))
)
SELECT t.line_id, t.file_id, f.account_id, t.trade_date, t.asset_name_txt, t.trade_details_txt,
       t.trade_quantity_num, t.trade_unit_price_num, t.trade_amount_gbp_num
FROM typed t JOIN files f ON t.file_id = f.file_id
WHERE NOT t.guarded AND f.header_ok AND t.file_id NOT IN (SELECT file_id FROM bad)
