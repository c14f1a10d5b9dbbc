"""DuckDB statements of what some queries return, used to test them.

Each statement reads the stored tables registered as views under their
names and computes the result straight from the definitions, by a different
route than the Spark plans (the weighted Jaccard, for instance, sums the
weights over the explicit intersection and union of the word sets).
"""

from __future__ import annotations


def _tokens(col: str) -> str:
    """Words of a text: split at single spaces, trailing empty words dropped."""
    return (f"(CASE WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, ' '), ' ') END)")


def _field_ok(col: str) -> str:
    return (f"({col} IS NOT NULL AND {col} <> '' AND strpos({col}, chr(9)) = 0 "
            f"AND strpos({col}, chr(10)) = 0 AND strpos({col}, chr(13)) = 0)")


# Shared definitions: valid messages and seeds with their words, the lexicon,
# online labels, resolved rules, N, and the lexicon weights.
_BASE = f"""
vm AS (SELECT user_id, msg_id, text, sent_at, received_at, {_tokens('text')} AS toks
       FROM chat_messages WHERE {_field_ok('text')}),
vs AS (SELECT seed_id, label, text, {_tokens('text')} AS toks
       FROM seed_texts WHERE {_field_ok('label')} AND {_field_ok('text')}),
lex AS (SELECT DISTINCT word FROM lexicon_words WHERE word IS NOT NULL),
onl AS (SELECT DISTINCT label FROM online_labels WHERE label IS NOT NULL),
rul AS (SELECT word, arg_max(label, rule_pos) AS label FROM keyword_rules GROUP BY word),
n AS (SELECT count(*) AS n FROM vm),
cw AS (SELECT w AS word, count(*) AS c FROM (SELECT unnest(toks) AS w FROM vm)
       WHERE w IN (SELECT word FROM lex) GROUP BY 1),
sw AS (SELECT w AS word, count(*) AS s FROM (SELECT unnest(toks) AS w FROM vs)
       WHERE w IN (SELECT word FROM lex) GROUP BY 1),
mx AS (SELECT max(s) AS m FROM sw),
wt AS (SELECT sw.word, s, c,
              CASE WHEN (n.n + 1) // (c + 1) = 0 THEN '-inf'::DOUBLE
                   ELSE 0.6::DOUBLE + 0.4::DOUBLE * (s::DOUBLE / mx.m)
                        * log10(((n.n + 1) // (c + 1))::DOUBLE) END AS weight
       FROM sw JOIN cw USING (word), n, mx),
mn AS (SELECT min(weight) AS mw FROM wt WHERE weight > '-inf'::DOUBLE),
g AS (SELECT word, weight / mn.mw AS g FROM wt, mn WHERE weight > '-inf'::DOUBLE)
"""

LEXICON_WEIGHTS_SQL = f"""
WITH {_BASE}
SELECT word, s::BIGINT AS seed_tf, c::BIGINT AS corpus_tf, weight,
       CASE WHEN weight > '-inf'::DOUBLE THEN weight / mn.mw END AS rel_weight
FROM wt, mn
"""

MINED_KEYWORDS_SQL = f"""
WITH {_BASE},
lc AS (SELECT label, w AS word, count(*) AS seed_tf
       FROM (SELECT label, unnest(toks) AS w FROM vs) WHERE w <> '' GROUP BY 1, 2),
cc AS (SELECT w AS word, count(*) AS corpus_tf FROM (SELECT unnest(toks) AS w FROM vm)
       WHERE w IN (SELECT word FROM lc) GROUP BY 1),
lm AS (SELECT label, max(seed_tf) AS t FROM lc GROUP BY 1)
SELECT lc.label, lc.word, lc.seed_tf::BIGINT AS seed_tf,
       coalesce(cc.corpus_tf, 0)::BIGINT AS corpus_tf,
       CASE WHEN (n.n + 1) // (coalesce(cc.corpus_tf, 0) + 1) = 0 THEN '-inf'::DOUBLE
            ELSE (0.5::DOUBLE + 0.5::DOUBLE * lc.seed_tf::DOUBLE / lm.t)
                 * log10(((n.n + 1) // (coalesce(cc.corpus_tf, 0) + 1))::DOUBLE) END AS weight
FROM lc JOIN lm USING (label) LEFT JOIN cc USING (word), n
"""

# Documents, candidate pairs and their scores of the lexical matcher.
_LEXICAL = f"""
WITH {_BASE},
docs AS (
  SELECT 'message' AS role, user_id, msg_id, text, count(*) AS copies FROM vm
   WHERE list_has_any(toks, (SELECT list(word) FROM lex)) GROUP BY user_id, msg_id, text
  UNION ALL
  SELECT 'offline_seed' AS role, label AS user_id, '' AS msg_id, text, count(*) AS copies FROM vs
   WHERE label NOT IN (SELECT label FROM onl)
     AND list_has_any(toks, (SELECT list(word) FROM lex)) GROUP BY label, text),
dpost AS (SELECT role, user_id, msg_id, text, copies, w AS word, count(*) AS tf
          FROM (SELECT role, user_id, msg_id, text, copies, unnest({_tokens('text')}) AS w FROM docs)
          WHERE w IN (SELECT word FROM lex) GROUP BY ALL),
sd AS (SELECT seed_id, label, text, toks FROM vs WHERE label IN (SELECT label FROM onl)),
spost AS (SELECT seed_id, w AS word, count(*) AS tf
          FROM (SELECT seed_id, unnest(toks) AS w FROM sd)
          WHERE w IN (SELECT word FROM lex) GROUP BY ALL),
pairs AS (SELECT d.role, d.user_id, d.msg_id, d.text, s.seed_id,
                 d.copies * sum(d.tf * s.tf) AS mult
          FROM dpost d JOIN spost s USING (word)
          GROUP BY d.role, d.user_id, d.msg_id, d.text, d.copies, s.seed_id),
pa AS (SELECT p.role, p.user_id, p.msg_id, p.text, p.seed_id, sd.label, p.mult,
              list_distinct({_tokens('p.text')}) AS a, list_distinct(sd.toks) AS b
       FROM pairs p JOIN sd ON p.seed_id = sd.seed_id),
inter AS (SELECT role, user_id, msg_id, text, seed_id, sum(coalesce(g.g, 1.0)) AS gi, count(*) AS n_shared
          FROM (SELECT role, user_id, msg_id, text, seed_id, unnest(list_intersect(a, b)) AS w FROM pa) x
          LEFT JOIN g ON g.word = x.w GROUP BY ALL),
uni AS (SELECT role, user_id, msg_id, text, seed_id, sum(coalesce(g.g, 1.0)) AS gu
        FROM (SELECT role, user_id, msg_id, text, seed_id,
                     unnest(list_distinct(list_concat(a, b))) AS w FROM pa) x
        LEFT JOIN g ON g.word = x.w GROUP BY ALL),
sc AS (SELECT pa.role, pa.user_id, pa.msg_id, pa.text, pa.seed_id, pa.label, pa.mult::BIGINT AS mult,
              inter.gi / uni.gu AS jaccard, inter.n_shared::INTEGER AS n_shared,
              1 - pow(3, -(inter.gi / uni.gu) * ln(inter.n_shared)) AS score
       FROM pa JOIN inter USING (role, user_id, msg_id, text, seed_id)
               JOIN uni USING (role, user_id, msg_id, text, seed_id))
"""

LEXICAL_PAIR_SCORES_SQL = _LEXICAL + """
SELECT user_id, msg_id, text, seed_id, label, mult, jaccard, n_shared, score FROM sc
"""


def _lexical_match(repeat: str) -> str:
    slot = ("coalesce(t{i}.label, '') AS label_{i}, coalesce(t{i}.score, 0.0) AS score_{i}, "
            "coalesce(t{i}.n_shared, 0)::INTEGER AS n_shared_{i}")
    joins = " ".join(
        f"LEFT JOIN top t{i} ON t{i}.role = d.role AND t{i}.user_id = d.user_id "
        f"AND t{i}.msg_id = d.msg_id AND t{i}.text = d.text AND t{i}.slot = {i}" for i in (1, 2, 3))
    return _LEXICAL + f""",
rep AS (SELECT sc.*, unnest(range({repeat})) AS r FROM sc),
rk AS (SELECT *, row_number() OVER (PARTITION BY role, user_id, msg_id, text
                  ORDER BY round(score, 9) DESC, label, n_shared DESC, seed_id) AS slot FROM rep),
top AS (SELECT * FROM rk WHERE slot <= 3),
hits AS (SELECT role, user_id, msg_id, text,
                list(struct_pack(word := w, label := rl) ORDER BY w) AS hl
         FROM (SELECT DISTINCT x.role, x.user_id, x.msg_id, x.text, x.w, rul.label AS rl
               FROM (SELECT role, user_id, msg_id, text, unnest({_tokens('text')}) AS w FROM docs) x
               JOIN rul ON rul.word = x.w)
         GROUP BY role, user_id, msg_id, text),
wide AS (SELECT d.role, d.user_id, d.msg_id, d.text, {', '.join(slot.format(i=i) for i in (1, 2, 3))}
         FROM docs d {joins})
SELECT w.user_id, w.msg_id, w.text,
       CASE WHEN h.hl IS NULL THEN '' WHEN len(h.hl) = 1 THEN h.hl[1].word
            ELSE coalesce(list_filter(h.hl, lambda x: x.label = w.label_1)[1].word, '') END AS hit_word,
       CASE WHEN h.hl IS NULL THEN '' WHEN len(h.hl) = 1 THEN h.hl[1].label
            ELSE coalesce(list_filter(h.hl, lambda x: x.label = w.label_1)[1].label, '') END AS hit_label,
       label_1, score_1, n_shared_1, label_2, score_2, n_shared_2, label_3, score_3, n_shared_3
FROM wide w LEFT JOIN hits h USING (role, user_id, msg_id, text)
"""


LEXICAL_MATCHES_SQL = _lexical_match("least(mult, 3)")
LEXICAL_MATCHES_DISTINCT_SQL = _lexical_match("1")
LEXICAL_MATCHES_ONLINE_SQL = LEXICAL_MATCHES_SQL + "WHERE w.role = 'message'"

CLEANED_MESSAGES_SQL = f"""
WITH pat AS (SELECT '\\[(?:' || string_agg('\\Q' || name || '\\E', '|') || ')\\]' AS p
             FROM (SELECT DISTINCT name FROM emoticon_names WHERE name IS NOT NULL AND name <> ''))
SELECT user_id, msg_id,
       regexp_replace(regexp_replace(text, (SELECT p FROM pat), '', 'g'),
                      '[^0-9 ,\\x{{4e00}}-\\x{{9fa5}}]', '', 'g') AS text,
       sent_at, received_at
FROM chat_messages WHERE {_field_ok('text')}
"""

_LINES = """
WITH l AS (SELECT file_name, line_no, line,
                  string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '\\t+$', ''), chr(9)) AS f
           FROM message_lines)
"""

PARSED_LINES_SQL = _LINES + """
SELECT file_name, line_no, f[1] AS user_id, f[2] AS msg_id, f[3] AS text FROM l WHERE len(f) = 3
"""

REJECTED_LINES_SQL = _LINES + """
SELECT file_name, line_no, line, len(f)::INTEGER AS n_fields FROM l WHERE len(f) <> 3
"""

MESSAGE_COPIES_SQL = f"""
WITH {_BASE}
SELECT user_id, msg_id, text, count(*)::BIGINT AS copies FROM vm GROUP BY 1, 2, 3
"""

SEED_COPIES_SQL = f"""
WITH {_BASE}
SELECT label, text, count(*)::BIGINT AS copies, min(seed_id) AS min_seed_id FROM vs GROUP BY 1, 2
"""

CORPUS_SIZE_SQL = f"""
WITH {_BASE}
SELECT (SELECT count(*) FROM vm)::BIGINT AS n_messages, (SELECT count(*) FROM vs)::BIGINT AS n_seeds
"""

RESOLVED_RULES_SQL = f"""
WITH {_BASE}
SELECT word, label FROM rul
"""

LABEL_TERM_COUNTS_SQL = f"""
WITH {_BASE}
SELECT label, w AS word, count(*)::BIGINT AS seed_tf
FROM (SELECT label, unnest(toks) AS w FROM vs) WHERE w <> '' GROUP BY 1, 2
"""

CORPUS_TERM_COUNTS_SQL = f"""
WITH {_BASE},
sv AS (SELECT DISTINCT w FROM (SELECT unnest(toks) AS w FROM vs) WHERE w <> '')
SELECT w AS word, count(*)::BIGINT AS corpus_tf
FROM (SELECT unnest(toks) AS w FROM vm) WHERE w IN (SELECT w FROM sv) GROUP BY 1
"""

LEXICON_CORPUS_COUNTS_SQL = f"""
WITH {_BASE}
SELECT word, c::BIGINT AS corpus_tf FROM cw
"""

LEXICON_MESSAGES_SQL = f"""
WITH {_BASE}
SELECT user_id, msg_id, text, sent_at, received_at FROM vm
WHERE list_has_any(toks, (SELECT list(word) FROM lex))
"""

RULE_HITS_SQL = f"""
WITH {_BASE}
SELECT DISTINCT x.user_id, x.msg_id, x.text, x.w AS word, rul.label
FROM (SELECT user_id, msg_id, text, unnest(toks) AS w FROM vm) x JOIN rul ON rul.word = x.w
"""

DAILY_RULE_HITS_SQL = f"""
WITH {_BASE},
rows AS (SELECT row_number() OVER () AS rid, received_at, toks FROM vm),
hit AS (SELECT DISTINCT rid, CAST(received_at AS DATE) AS arrival_day, rul.label
        FROM (SELECT rid, received_at, unnest(toks) AS w FROM rows) x JOIN rul ON rul.word = x.w)
SELECT arrival_day, label, count(*)::BIGINT AS n_messages FROM hit GROUP BY 1, 2
"""

CAPPED_SEED_VOCABULARY_SQL = f"""
WITH {_BASE},
sv AS (SELECT DISTINCT w FROM (SELECT unnest(toks) AS w FROM vs))
SELECT w AS word, count(*)::BIGINT AS corpus_tf
FROM (SELECT unnest(toks) AS w FROM vm) WHERE w IN (SELECT w FROM sv)
GROUP BY 1 HAVING count(*) < 30000
"""

_CROSS_MATCHES = f"""
WITH {_BASE},
sd AS (SELECT seed_id, label, text, list_distinct(toks) AS ws FROM vs WHERE label IN (SELECT label FROM onl)),
p AS (SELECT a.seed_id, b.seed_id AS other, b.label AS other_label, list_intersect(a.ws, b.ws) AS i,
             list_distinct(list_concat(a.ws, b.ws)) AS u
      FROM sd a JOIN sd b ON a.text <> b.text
      WHERE list_has_any(list_intersect(a.ws, b.ws), (SELECT list(word) FROM lex))),
gi AS (SELECT seed_id, other, sum(coalesce(g, 1)) AS gi
       FROM (SELECT seed_id, other, unnest(i) AS word FROM p) LEFT JOIN g USING (word) GROUP BY 1, 2),
gu AS (SELECT seed_id, other, sum(coalesce(g, 1)) AS gu
       FROM (SELECT seed_id, other, unnest(u) AS word FROM p) LEFT JOIN g USING (word) GROUP BY 1, 2),
scored AS (SELECT *, 1 - pow(3, -(gi / gu) * ln(len(i))) AS score
           FROM p JOIN gi USING (seed_id, other) JOIN gu USING (seed_id, other)),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (
           PARTITION BY seed_id ORDER BY round(score, 9) DESC, other_label, len(i) DESC, other) = 1),
crossed AS (SELECT seed_id, label, text, other AS match_seed_id, coalesce(other_label, '') AS match_label,
                   coalesce(score, 0.0)::DOUBLE AS score, coalesce(len(i), 0)::INTEGER AS n_shared
            FROM sd LEFT JOIN best USING (seed_id))
"""

CROSS_MATCHES_SQL = _CROSS_MATCHES + "SELECT * FROM crossed"

MATCH_QUALITY_SQL = _CROSS_MATCHES + """,
counts AS (
  SELECT l.label, t.pct::INTEGER AS threshold_pct,
         (SELECT count(*) FROM crossed c WHERE c.label = l.label) AS n_seeds,
         (SELECT count(*) FROM crossed c WHERE c.match_label = l.label AND round(c.score, 9) >= t.pct / 100) AS n_predicted,
         (SELECT count(*) FROM crossed c WHERE c.match_label = l.label AND c.label = l.label
            AND round(c.score, 9) >= t.pct / 100) AS n_correct
  FROM (SELECT DISTINCT label FROM crossed) l, (SELECT unnest(range(0, 100, 10)) AS pct) t)
SELECT *, CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision, n_correct / n_seeds AS recall
FROM counts
"""

_MATCHED = f"""
WITH {_BASE}, found AS ({LEXICAL_MATCHES_ONLINE_SQL})
"""

MATCHED_KEYWORDS_SQL = _MATCHED + """,
lw AS (SELECT label_1 AS label, unnest(vm.toks) AS word FROM vm JOIN found USING (user_id, msg_id, text) WHERE score_1 > 0),
lc AS (SELECT label, word, count(*) AS tf FROM lw WHERE word <> '' GROUP BY 1, 2),
cc AS (SELECT word, count(*) AS c FROM (SELECT unnest(toks) AS word FROM vm) GROUP BY 1),
q AS (SELECT lc.*, c, (n + 1) // (c + 1) AS q, max(tf) OVER (PARTITION BY label) AS t FROM lc JOIN cc USING (word), n)
SELECT label, word, tf AS matched_tf, c AS corpus_tf,
       CASE WHEN q = 0 THEN '-inf'::DOUBLE ELSE (0.5 + 0.5 * tf / t)::DOUBLE * log10(q::DOUBLE) END AS weight,
       word IN (SELECT word FROM lex) AS in_lexicon
FROM q
"""

REVIEW_SAMPLE_SQL = _MATCHED + """,
m AS (SELECT label_1 AS label, sha256(concat_ws(chr(9), user_id, msg_id, text)) AS doc_hash, text,
             score_1 AS score, n_shared_1 AS n_shared, hit_word FROM found WHERE score_1 > 0)
SELECT label, row_number() OVER w AS sample_rank, doc_hash, text, score, n_shared, hit_word,
       count(*) OVER (PARTITION BY label) AS n_docs
FROM m WINDOW w AS (PARTITION BY label ORDER BY doc_hash) QUALIFY sample_rank <= 50
"""

LEXICON_NEIGHBOURS_SQL = f"""
WITH {_BASE},
v AS (SELECT word, vec::DOUBLE[] AS vec, word IN (SELECT word FROM lex) AS known FROM word_vectors
      WHERE list_sum(list_transform(vec, lambda x: abs(x))) > 0),
c AS (SELECT a.word, b.word AS neighbour, list_cosine_similarity(a.vec, b.vec) AS cosine
      FROM v a JOIN v b ON a.known AND NOT b.known),
r AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, neighbour) AS neighbour_rank,
             neighbour, cosine FROM c QUALIFY neighbour_rank <= 10),
cc AS (SELECT w, count(*) AS n FROM (SELECT unnest(toks) AS w FROM vm) GROUP BY 1)
SELECT r.*, coalesce(cc.n, 0) AS corpus_tf FROM r LEFT JOIN cc ON w = neighbour
"""

LABEL_MAX_TF_SQL = f"""
WITH {_BASE},
lc AS (SELECT label, w, count(*) AS tf FROM (SELECT label, unnest(toks) AS w FROM vs) WHERE w <> '' GROUP BY 1, 2)
SELECT label, max(tf)::BIGINT AS max_tf, count(*)::BIGINT AS n_words,
       (SELECT count(*) FROM vs WHERE vs.label = lc.label)::BIGINT AS n_seeds FROM lc GROUP BY label
"""

NEW_KEYWORDS_SQL = f"""
WITH mined AS ({MINED_KEYWORDS_SQL}),
fresh AS (SELECT * FROM mined WHERE weight > '-inf'::DOUBLE
          AND word NOT IN (SELECT word FROM lexicon_words WHERE word IS NOT NULL))
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY weight DESC, word))::INTEGER AS kw_rank,
       word, weight, seed_tf, corpus_tf FROM fresh QUALIFY kw_rank <= 20
"""

JOINED_TERM_COUNTS_SQL = f"""
WITH {_BASE}
SELECT word, s::BIGINT AS seed_tf, c::BIGINT AS corpus_tf FROM sw JOIN cw USING (word)
"""

WEIGHT_BOUNDS_SQL = f"""
WITH {_BASE}
SELECT n.n::BIGINT, mx.m::BIGINT, mn.mw, (SELECT count(*) FROM g)::BIGINT FROM n, mx, mn
"""

LEXICON_WORD_STATS_SQL = f"""
WITH {_BASE}
SELECT word, coalesce(s.s, 0)::BIGINT, coalesce(c.c, 0)::BIGINT, wt.weight, g.g, rul.label
FROM lex LEFT JOIN sw s USING (word) LEFT JOIN cw c USING (word) LEFT JOIN wt USING (word)
         LEFT JOIN g USING (word) LEFT JOIN rul USING (word)
"""

INVERTED_INDEX_SQL = _LEXICAL + """
SELECT word, role, NULL::BIGINT AS seed_id, user_id, msg_id, text, tf::BIGINT AS tf, copies::BIGINT AS copies FROM dpost
UNION ALL
SELECT word, 'seed', seed_id, label, '', text, tf::BIGINT, 1 FROM spost JOIN sd USING (seed_id)
"""

POSTING_LIST_SIZES_SQL = f"""
WITH index AS ({INVERTED_INDEX_SQL}),
sizes AS (SELECT word, coalesce(sum(tf * copies) FILTER (role <> 'seed'), 0)::BIGINT AS d,
                 coalesce(sum(tf) FILTER (role = 'seed'), 0)::BIGINT AS s,
                 count(*) FILTER (role <> 'seed') AS n FROM index GROUP BY word)
SELECT word, d, s, d * s, n FROM sizes
"""

TOP_LABELS_SQL = f"""
SELECT label_1, count(*), count(*) FILTER (hit_word <> ''), avg(score_1) FROM ({LEXICAL_MATCHES_SQL}) GROUP BY 1
"""

SENDER_SUMMARY_SQL = f"""
WITH m AS ({LEXICAL_MATCHES_ONLINE_SQL}),
best AS (SELECT user_id, max(round(score_1, 9)) AS best FROM m GROUP BY 1)
SELECT user_id, count(*), count(*) FILTER (hit_word <> ''), max(score_1),
       min(label_1) FILTER (round(score_1, 9) = best) FROM m JOIN best USING (user_id) GROUP BY 1
"""

TEXT_ROLES_SQL = f"""
WITH {_BASE}
SELECT 'message', NULL::BIGINT, NULL, user_id, msg_id, text FROM vm
UNION ALL
SELECT CASE WHEN label IN (SELECT label FROM onl) THEN 'seed' ELSE 'offline_seed' END,
       seed_id, label, label, '', text FROM vs
"""

CAPPED_SEED_WORDS_SQL = f"""
WITH {_BASE}
SELECT w, count(*)::BIGINT FROM (SELECT unnest(toks) AS w FROM vm)
WHERE w IN (SELECT unnest(toks) FROM vs) GROUP BY 1 HAVING count(*) >= 30000
"""

# Every word of the seeds and messages that is under the cap, with its entries.
SEMANTIC_POSTINGS_SQL = f"""
WITH {_BASE},
v AS (SELECT w FROM (SELECT unnest(toks) AS w FROM vm) WHERE w IN (SELECT unnest(toks) FROM vs)
      GROUP BY 1 HAVING count(*) < 30000),
docs AS (SELECT 'message' AS role, NULL::BIGINT AS seed_id, NULL AS label, user_id, msg_id, text, count(*) AS copies
         FROM vm GROUP BY ALL
         UNION ALL SELECT 'seed', seed_id, label, label, 'seed', text, 1 FROM vs),
post AS (SELECT w, role, seed_id, label, user_id, msg_id, text, count(*) AS tf, copies
         FROM (SELECT *, unnest({_tokens('text')}) AS w FROM docs) WHERE w IN (SELECT w FROM v) GROUP BY ALL)
SELECT w, role, seed_id, user_id, msg_id, text, tf, copies FROM post
QUALIFY sum(tf * copies) OVER (PARTITION BY w) >= 2
"""

ORACLES: dict[str, str] = {
    "cross_match_seeds_lexical": CROSS_MATCHES_SQL,
    "evaluate_lexical_match": MATCH_QUALITY_SQL,
    "mine_matched_message_keywords": MATCHED_KEYWORDS_SQL,
    "sample_matches_for_review": REVIEW_SAMPLE_SQL,
    "lexicon_neighbours_given_vectors": LEXICON_NEIGHBOURS_SQL,
    "lexicon_weights": LEXICON_WEIGHTS_SQL,
    "mine_label_keywords": MINED_KEYWORDS_SQL,
    "lexical_pair_scores": LEXICAL_PAIR_SCORES_SQL,
    "match_seeds_lexical": LEXICAL_MATCHES_SQL,
    "match_seeds_lexical_distinct": LEXICAL_MATCHES_DISTINCT_SQL,
    "clean_messages": CLEANED_MESSAGES_SQL,
    "parse_message_lines": PARSED_LINES_SQL,
    "rejected_message_lines": REJECTED_LINES_SQL,
    "message_copies": MESSAGE_COPIES_SQL,
    "seed_copies": SEED_COPIES_SQL,
    "corpus_size": CORPUS_SIZE_SQL,
    "resolve_keyword_rules": RESOLVED_RULES_SQL,
    "label_term_counts": LABEL_TERM_COUNTS_SQL,
    "corpus_term_counts": CORPUS_TERM_COUNTS_SQL,
    "lexicon_corpus_counts": LEXICON_CORPUS_COUNTS_SQL,
    "lexicon_messages": LEXICON_MESSAGES_SQL,
    "rule_keyword_hits": RULE_HITS_SQL,
    "daily_rule_hits": DAILY_RULE_HITS_SQL,
    "capped_seed_vocabulary": CAPPED_SEED_VOCABULARY_SQL,
    "label_max_tf": LABEL_MAX_TF_SQL,
    "new_keyword_candidates": NEW_KEYWORDS_SQL,
    "joined_term_counts": JOINED_TERM_COUNTS_SQL,
    "weight_bounds": WEIGHT_BOUNDS_SQL,
    "lexicon_word_stats": LEXICON_WORD_STATS_SQL,
    "inverted_index": INVERTED_INDEX_SQL,
    "posting_list_sizes": POSTING_LIST_SIZES_SQL,
    "top_label_counts": TOP_LABELS_SQL,
    "user_match_summary": SENDER_SUMMARY_SQL,
    "assign_doc_roles": TEXT_ROLES_SQL,
    "capped_seed_words": CAPPED_SEED_WORDS_SQL,
    "semantic_postings": SEMANTIC_POSTINGS_SQL,
}
