"""Reference SQL (DuckDB dialect) for the text jobs in ``text_jobs``."""

MATCHING_LINES_PER_FILE_SQL = """
SELECT file_name, needle, count(*) FILTER (WHERE contains(value, needle)) AS lines
FROM text_lines, (VALUES ('a'), ('b')) n(needle) GROUP BY ALL
"""

# White space as the tokenizer reads it: space, tab, newline, vertical tab,
# form feed and carriage return.
_WS = "[ \\t\\n\\x0B\\f\\r]"

SENTENCE_WORDS_SQL = f"""
SELECT sentence_id, label,
       CASE WHEN sentence <> '' AND regexp_full_match(sentence, '{_WS}+') THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(lower(sentence), '{_WS}+$', ''), '{_WS}') END AS words
FROM labelled_sentences
"""
