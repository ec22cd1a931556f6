-- $1 trimmed, with every run of cased letters starting upper-case and continuing lower-case
CASE WHEN $1 IS NOT NULL THEN coalesce(array_to_string(list_transform(
    regexp_extract_all({{ strip($1) }}, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
    lambda run: upper(run[1]) || lower(run[2:])
), ''), '') END
