-- The wrapper dimension over the staged rows with its hashed key.
WITH ws AS (
    -- The characters with the Unicode White_Space property.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w
),
m_files AS (
    SELECT file_id, account_id, file_name, landed_at,
           list_has_all(string_split(rtrim(ltrim(header_line, chr(65279)), chr(13) || chr(10)), ','), ['wrapper_key', 'wrapper_name_txt', 'wrapper_type_cd', 'wrapper_subtype_cd', 'tax_regime_uk_cd']) AS header_ok
    FROM landed_files WHERE regexp_full_match(file_name, 'dim_wrapper\.csv')
),
m_lines AS (
    SELECT DISTINCT l.* FROM account_kinds l JOIN m_files f ON l.file_id = f.file_id
),
m_bad AS (
    SELECT DISTINCT file_id FROM m_lines, ws WHERE wrapper_key IS NOT NULL AND (FALSE)
),
m_ok AS (
    SELECT * FROM m_files WHERE header_ok AND file_id NOT IN (SELECT file_id FROM m_bad)
),
m_current AS (
    SELECT file_id FROM (
        SELECT file_id, row_number() OVER (PARTITION BY account_id, file_name ORDER BY landed_at DESC, file_id DESC) AS rn
        FROM m_ok WHERE account_id IS NOT NULL) WHERE rn = 1
),
latest AS (
    SELECT * FROM (
        SELECT l.*, row_number() OVER (PARTITION BY upper(trim(l.wrapper_key, ws.w))
                                       ORDER BY f.landed_at DESC, f.file_id DESC, l.line_id DESC) AS rn
        FROM m_lines l JOIN m_ok f ON l.file_id = f.file_id, ws
        WHERE l.wrapper_key IS NOT NULL) WHERE rn = 1
),
staged AS (
    SELECT upper(trim(wrapper_key, ws.w)) AS wrapper_key, upper(trim(wrapper_name_txt, ws.w)) AS wrapper_name_txt,
           upper(trim(wrapper_type_cd, ws.w)) AS wrapper_type_cd, upper(trim(wrapper_subtype_cd, ws.w)) AS wrapper_subtype_cd,
           upper(trim(tax_regime_uk_cd, ws.w)) AS tax_regime_uk_cd
    FROM latest, ws
)
SELECT md5(coalesce(wrapper_key, '_dbt_utils_surrogate_key_null_')) AS wrapper_id, wrapper_name_txt AS wrapper_name, wrapper_type_cd AS wrapper_type,
       wrapper_subtype_cd AS wrapper_subtype, tax_regime_uk_cd AS uk_tax_regime FROM staged
