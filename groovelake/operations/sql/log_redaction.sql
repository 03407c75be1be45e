-- Log lines with secrets and personal data masked.
WITH lines AS (
    SELECT DISTINCT account_id, log_file, line_no, message AS original, (message)
        .regexp_replace(
            '(?i)(password|pwd|passwd|pass)["'']?[\s\v]*[:=][\s\v]*["'']?[^\s\v"'']+',
            '***REDACTED***', 'g')
        .regexp_replace(
            '(?i)(api_key|apikey|key)["'']?[\s\v]*[:=][\s\v]*["'']?[^\s\v"'']+',
            '***REDACTED***', 'g')
        .regexp_replace(
            '(?i)(token|access_token|refresh_token)["'']?[\s\v]*[:=][\s\v]*["'']?[^\s\v"'']+',
            '***REDACTED***', 'g')
        .regexp_replace(
            '(?i)(secret|client_secret)["'']?[\s\v]*[:=][\s\v]*["'']?[^\s\v"'']+',
            '***REDACTED***', 'g')
        .regexp_replace(
            '(?i)(cookie|session)["'']?[\s\v]*[:=][\s\v]*["'']?[^\s\v"'']+',
            '***REDACTED***', 'g')
        .regexp_replace(
            '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b',
            '***EMAIL***', 'g')
        .regexp_replace(
            '\b\d{3}-\d{2}-\d{4}\b',
            '***SSN***', 'g')
        .regexp_replace(
            '\b\d{16}\b',
            '***CARD***', 'g') AS masked
    FROM log_lines
)
SELECT account_id, log_file, line_no, masked AS message, masked IS DISTINCT FROM original AS changed FROM lines
