"""DuckDB reference queries for the file inspection jobs."""

# Regex patterns that match byte sequences in hex-encoded file contents.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8 = (
    f"([0-7].|(C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|(E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].){_UTF8_CONTINUATION_BYTE}"
    f"|(F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.){_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE})*"
)
_HEBREW_WORD = "^(..)*(E.|F[0-9A]){3}"

ENCODING_PROFILE = f"""
WITH digits AS (
    SELECT file_id, stated_encoding, coalesce(hex(file_bytes), '') AS hex FROM schedule_files),
profiles AS (
    SELECT *, length(hex) // 2 AS n_bytes,
           length(regexp_replace(hex, '[0-7].|(.).', '\\1', 'g')) AS high_bytes,
           CASE WHEN hex = '' THEN 'empty'
                WHEN hex[:4] IN ('FFFE', 'FEFF') THEN 'utf-16'
                WHEN high_bytes = 0 THEN 'ascii'
                WHEN regexp_full_match(hex, '{_UTF8}') THEN 'utf-8'
                WHEN regexp_matches(hex, '{_HEBREW_WORD}') THEN 'cp1255'
                ELSE 'cp1252' END AS encoding
    FROM digits)
SELECT file_id, n_bytes, high_bytes, encoding,
       CASE WHEN stated_encoding IS NULL THEN NULL
            WHEN encoding IN ('empty', 'ascii') THEN false
            ELSE stated_encoding <> encoding END AS claim_wrong
FROM profiles"""
