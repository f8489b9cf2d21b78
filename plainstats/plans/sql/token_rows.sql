-- One row per token occurrence: source and token.
SELECT source, word FROM {{text_tokens}}
