"""SQL fragments shared by the report queries."""

ACTIVE_NORMAL = "situacao = 'Ativa' AND regime_tributario = 'Normal (Presumido/Real)'"
CANDIDATE = f"{ACTIVE_NORMAL} AND pd_nivel IS NOT NULL"
INNOVATION_LISTS = "'INPI', 'FINEP', 'BNDES', 'EMBRAPII'"
ACTUAL_PROFIT_PROXY = (
    "porte = 'Demais' OR capital_social >= 1000000 OR cnae_principal LIKE '64%'"
)

REGIME = """CASE WHEN opcao_mei THEN 'MEI' WHEN opcao_simples THEN 'Simples Nacional'
                 ELSE 'Normal (Presumido/Real)' END"""

SCORE = """CASE WHEN NOT flag_lei_do_bem THEN greatest(0, list_sum([
    40 * (regime_tributario = 'Normal (Presumido/Real)')::INT,
    25 * (pd_nivel = 'Alta')::INT,
    15 * (pd_nivel = 'Media')::INT,
    20 * flag_inova::INT,
    15 * (porte = 'Demais' OR capital_social >= 1000000)::INT,
    -10 * flag_pgfn::INT]))::INT END"""


def digits(text: str) -> str:
    """Return SQL that strips everything but ASCII digits from a string."""
    return rf"regexp_replace({text}, '\D', '', 'g')"


def valid_id(text: str = "cnpj") -> str:
    """Return SQL that yields an ID's digits if there are exactly 14, otherwise null."""
    return f"CASE WHEN length({digits(text)}) = 14 THEN {digits(text)} END"


def trimmed(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\s\v\x{85}\pZ]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def has_text(text: str) -> str:
    """Return a SQL predicate that checks a string is neither null nor blank."""
    return f"coalesce({trimmed(text)} <> '', false)"


def folded(text: str) -> str:
    """Return SQL that strips accents from a string, then lowercases and trims it.

    SQL lacks NFKD normalization, so only common compatibility characters are expanded.
    """
    expanded = f"replace(translate({text}, 'ªº' || chr(160), 'ao '), chr(64257), 'fi')"
    return trimmed(f"lower(strip_accents(coalesce({expanded}, '')))")


def listed(list_names: str) -> str:
    """Return a SQL predicate that checks ``id`` is on any of the quoted, comma-separated lists."""
    return (
        f"coalesce(id IN (SELECT id FROM entries WHERE lista IN ({list_names})), false)"
    )


def total(amount: str, condition: str = "true") -> str:
    """Return SQL that sums a monetary amount where ``condition`` holds, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)::DECIMAL(28, 2)"


# WITH clause defining CTEs of the cleaned inputs, in which ``id`` is the valid ID or null.
WITH_VIEWS = f"""
WITH RECURSIVE tidy_rules AS (
    SELECT DISTINCT {folded("nivel")} AS nivel, {folded("tipo")} AS tipo,
           coalesce({trimmed("codigo")}, '') AS codigo
    FROM sector_rules
), rules AS (
    SELECT * FROM tidy_rules
    WHERE codigo <> '' AND nivel || '/' || tipo IN ('alta/divisao', 'alta/classe', 'media/divisao')
), registry AS (
    SELECT *, {valid_id()} AS id, left({valid_id()}, 8) AS root,
           (SELECT secao FROM activities WHERE codigo = left(cnae_principal, 2)) AS secao
    FROM establishments
), entries AS (
    SELECT *, {valid_id()} AS id, left({valid_id()}, 8) AS root FROM list_entries
), debts AS (
    SELECT DISTINCT inscricao_id, {valid_id()} AS id, categoria, situacao_debito, valor,
           coalesce(situacao_debito NOT IN ('SUSPENSO', 'GARANTIDO'), true) AS blocks
    FROM debt_entries WHERE {valid_id()} IS NOT NULL
), bought AS (
    SELECT *, {valid_id()} AS id FROM revenues
), filed AS (
    SELECT DISTINCT *, {valid_id()} AS id, {REGIME} AS regime_tributario,
           CASE WHEN regexp_full_match(capital_texto, '[0-9]{{1,16}},[0-9]{{2}}')
                THEN replace(capital_texto, ',', '.')::DECIMAL(18, 2) END AS capital_social,
           CASE WHEN regexp_full_match(abertura_texto, '[0-9]{{8}}') AND abertura_texto >= '0001'
                THEN try_strptime(abertura_texto, '%Y%m%d')::DATE END AS data_abertura
    FROM filings WHERE {valid_id()} IS NOT NULL
), latest AS (
    SELECT * FROM filed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY filed_at DESC, filing_id DESC) = 1
), classified AS (
    SELECT *, (
        SELECT CASE min(nivel) WHEN 'alta' THEN 'Alta' WHEN 'media' THEN 'Media' END FROM rules
        WHERE codigo = left(cnae_principal, CASE tipo WHEN 'classe' THEN 4 ELSE 2 END)
    ) AS pd_nivel
    FROM registry
), enriched AS (
    SELECT *, {SCORE} AS score_lei_do_bem
    FROM (
        SELECT *, {listed("'MCTI'")} AS flag_lei_do_bem, {listed("'INPI'")} AS flag_inova
        FROM classified
    )
)"""

# WITH clause defining the ``layouts`` and ``records`` (data lines) of the downloaded lists.
WITH_DOWNLOADS = f"""
WITH delimited AS (
    SELECT file_name, if(contains(line_text, ';'), ';', ',') AS delimiter
    FROM list_lines WHERE line_no = 1
), parsed AS (
    SELECT *, regexp_extract_all(
        if(line_no = 1, ltrim(line_text, chr(65279)), line_text) || delimiter,
        replace('((?:"(?:[^"]|"")*")?[^;]*);', ';', delimiter), 1) AS fields
    FROM list_lines JOIN delimited USING (file_name)
), layouts AS (
    SELECT file_name, lista, delimiter, len(fields) AS width, list_position(
        [contains({folded("name")}, 'cnpj') FOR name IN fields], true) AS key_position
    FROM parsed WHERE line_no = 1
), records AS (
    SELECT file_name, len(fields) > width AS skipped, {valid_id("fields[key_position]")} AS id
    FROM parsed JOIN layouts USING (file_name) WHERE line_no <> 1 AND line_text <> ''
)"""
