"""Small synthetic test tables in which nearly every value is an edge case."""

import random
from datetime import date, timedelta
from decimal import Decimal

from firmscope import domain
from firmscope.sources.schemas import SCHEMAS
from tests.support import make_timestamp, make_id, punctuated

NBSP = "\N{NO-BREAK SPACE}"
INVALID_IDS = [
    None,
    "",
    "n/d",
    "00000001",
    "0000001000199",
    "000000010001999",
    "０" * 14,
]
NAMES = [
    *(
        None,
        "",
        " \t",
        "Indústria de Aço",
        f"{NBSP}INDUSTRIA DE ACO\t",
        "Industria  de Aco",
    ),
    *(
        "Indu\N{COMBINING ACUTE ACCENT}stria de Asa",
        "Agroindústria Delta",
        "industria de ac",
    ),
    *(
        "O\N{LATIN SMALL LIGATURE FI}cina Nº 1",
        "OFICINA NO 1",
        "oficina n 7",
        "100% d'Água_",
        "a",
    ),
    *(
        'Sol; "Lua", Mar',
        "Duas\nLinhas",
        "Três\r\nLinhas\r",
        "Barra\\",
        '\\"',
        '"',
        "#1",
        "zz",
    ),
    "Longa " * 300,
]
ACTIVITY_CODES = [
    None,
    "",
    "6",
    "6201501",
    "3250701",
    "3299099",
    "32.50-7/01",
    "0111301",
    "111301",
]
ACTIVITY_CODES += ["6422100", "4781400", "4399103", "6201501\n"]
AMOUNTS = (
    "-5 0 0.01 10000 10000.01 100000 999999.99 1000000 10000000 78000000 78000000.01"
)
MONEY = [None, *map(Decimal, AMOUNTS.split()), Decimal("9999999999999999.99")]
DATES = [None, date(1500, 3, 1), date(1989, 12, 31), date(1990, 1, 1), date(2000, 1, 1)]
DATES += [date(2000, 12, 31), date(2021, 4, 1), date(2025, 3, 31), date(9999, 12, 31)]
FLAGS = [None, True, False]
YEARS = [None, 2018, 2019, 2020, 2022, 2024, 2025]
STATUSES = [
    None,
    "",
    "ativa",
    "Inapta",
    domain.CLOSED,
    domain.CLOSED,
    *[domain.ACTIVE] * 8,
]
REGIMES = [None, "", *domain.REGIMES, *[domain.NORMAL] * 4]
SIZES = [None, "", *domain.SIZES]
PLACES = [None, "", "VILA ALTA", "OLHO D'AGUA"]
LEGAL_FORMS = [None, "Sociedade por Cotas", "Companhia Fechada"]
ESTABLISHMENT_TYPES = [None, "Matriz", "Matriz", "Filial"]
PHONES = [
    None,
    "",
    NBSP,
    "sem telefone",
    "(51) 0000-0001",
    "5100000001",
    "55 0",
    "５１",
]
EMAILS = [None, "", "\t", "junk", "a@b.example", f" A@B.example{NBSP}"]
LIST_NAMES = [
    *[domain.BENEFICIARY_LIST] * 3,
    *domain.INNOVATION_LISTS,
    *domain.REGISTER_LISTS,
    "mcti",
]
HEADERS = [
    *("nome;Nº CNPJ;cnpj_raiz", "nome,ÇNPJ", "cnpj", "sem;chave", '"a;b";"c""cnpj"'),
    *('\N{BYTE ORDER MARK}"a,b",cnpj', f"cnpj {make_id(1)},x", ""),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables from the values above, including duplicate keys and rows."""
    rng = random.Random(seed)

    def random_id() -> str | None:
        cnpj = make_id(rng.randrange(40), rng.randrange(1, 4))
        variants = [
            cnpj,
            cnpj,
            punctuated(cnpj),
            f" '{cnpj}\n",
            rng.choice(INVALID_IDS),
        ]
        return rng.choice(variants)

    def random_root_id() -> str:
        return f"{rng.randrange(90):08d}"

    def random_timestamp() -> object:
        return make_timestamp(
            days=rng.randrange(3), minutes=rng.choice([0, 1, 2, 59, 60, 1439])
        )

    def generate_rows(
        count: int, id_col: str = "", add_duplicates: bool = True, **columns: object
    ) -> list[dict]:
        rows = [
            {
                name: spec() if callable(spec) else rng.choice(spec)
                for name, spec in columns.items()
            }
            | ({id_col: row_id} if id_col else {})
            for row_id in range(count)
        ]
        return rows + (rng.sample(rows, count // 8) if add_duplicates else [])

    def mostly_null(values: list) -> list:
        return [*values, *[None] * (9 * len(values))]

    common_columns = {
        "cnpj": random_id,
        "razao_social": NAMES,
        "cnae_principal": ACTIVITY_CODES,
        "situacao": STATUSES,
        "porte": SIZES,
        "matriz_filial": ESTABLISHMENT_TYPES,
        "telefone": PHONES,
        "email": EMAILS,
    }
    filings = generate_rows(
        300,
        id_col="filing_id",
        **common_columns,
        filed_at=random_timestamp,
        opcao_mei=[*FLAGS, False],
        opcao_simples=FLAGS,
        capital_texto=[
            None,
            "",
            "1000000,00",
            "0,50",
            "-1,00",
            "1,0",
            "1,00\n",
            "9" * 17 + ",00",
        ],
        abertura_texto=[
            None,
            "0",
            "00000101",
            "15000229",
            "20240229",
            "20230229",
            "2024011 ",
        ],
        natureza_codigo=[None, "", "0001", "1"],
        municipio_codigo=[None, "0001", "0002"],
    )
    for filing in filings:
        delay = timedelta(hours=24, microseconds=filing["filing_id"] % 3 - 1)
        filing["received_at"] = filing["filed_at"] + delay
    return {
        "establishments": generate_rows(
            900,
            **common_columns,
            regime_tributario=REGIMES,
            natureza=LEGAL_FORMS,
            municipio_nome=PLACES,
            data_abertura=DATES,
            data_situacao=DATES,
            qtd_socios=[None, -1, 0, 2, 5, 6],
            qtd_inscricoes_uniao=[None, 1, 2],
            **dict.fromkeys(
                ("capital_social", "divida", *domain.DEBT_CATEGORIES), MONEY
            ),
            **dict.fromkeys(domain.MARKER_LABELS, FLAGS),
        ),
        "filings": filings,
        "debt_entries": generate_rows(
            150,
            id_col="inscricao_id",
            cnpj=lambda: rng.choice(
                [random_id(), random_id(), make_id(rng.randrange(60), 9)]
            ),
            categoria=[None, "outra", *domain.DEBT_CATEGORIES],
            situacao_debito=[
                None,
                "suspenso",
                "EM COBRANCA",
                *domain.NON_BLOCKING_STATUSES,
            ],
            valor=MONEY,
            published_at=random_timestamp,
        ),
        "list_entries": generate_rows(
            220,
            lista=LIST_NAMES,
            cnpj=lambda: rng.choice(
                [random_id(), random_id(), None, make_id(rng.randrange(60), 9)]
            ),
            nome=[
                *NAMES,
                "industria de aso",
                "ofcina no 2",
                "b",
                "zzzz",
                "Longa " * 299 + "Lona",
            ],
            ano=YEARS,
            published_at=random_timestamp,
        ),
        "list_lines": _generate_downloads(rng),
        "revenues": generate_rows(
            200,
            cnpj=random_id,
            ano=YEARS,
            fonte=["a"],
            receita_anual=MONEY,
            empregados=[None, 0, 7],
        ),
        "partners": generate_rows(
            110,
            cnpj_raiz=random_root_id,
            tipo_socio=["PF", "PJ", "PJ", "pj"],
            socio_id=lambda: rng.choice(
                [
                    None,
                    "",
                    random_root_id(),
                    random_root_id(),
                    random_root_id(),
                    random_root_id(),
                    random_root_id(),
                ]
            ),
        ),
        "sector_rules": generate_rows(
            40,
            nivel=[None, "Baixa", "Alta", " ALTA\t", "MÉDIA", "media"],
            tipo=[None, "grupo", "Divisão", "divisao", f"classe{NBSP}"],
            codigo=[None, " ", "6", "62", " 01", "32", "3250", "6422", "4781"],
        ),
        "activities": [
            {"codigo": code, "descricao": f"Ramo {code}", "secao": section}
            for code, section in {
                "62": "A",
                "47": "F",
                "43": "H",
                "32": None,
                "6": "C",
            }.items()
        ],
        "municipalities": [{"codigo": "0001", "nome": "VILA ALTA"}],
        "legal_forms": [{"codigo": "0001", "nome": "Companhia Fechada"}],
        "saved_searches": generate_rows(
            70,
            id_col="search_id",
            add_duplicates=False,
            nome=mostly_null([" ", "%", "_", "d'", "INDÚSTRIA", "fi"]),
            cnpj_trecho=mostly_null(["abc", "1/0001", "99"]),
            cnae_prefixo=mostly_null(["", "3", "%"]),
            secao=mostly_null(["A", ""]),
            natureza=mostly_null(LEGAL_FORMS),
            matriz_filial=mostly_null(ESTABLISHMENT_TYPES),
            regime_tributario=mostly_null(REGIMES),
            situacao=mostly_null(STATUSES),
            porte=mostly_null(SIZES),
            municipio_nome=mostly_null(PLACES),
            ano_min=mostly_null([-5, 0, 2000, 10_000]),
            ordem_coluna=[None, "secao", "CNPJ", *SCHEMAS["establishments"].names],
            ordem_desc=FLAGS,
            pagina=[*[None, -1, 0, 1, 2] * 8, 20, 2**31 - 1],
            **dict.fromkeys(("socios_min", "socios_max"), mostly_null([0, 2])),
            **dict.fromkeys(
                ("capital_min", "divida_min", "divida_max"), mostly_null(MONEY)
            ),
            **dict.fromkeys(
                ("tem_email", "tem_telefone", *domain.MARKER_LABELS), mostly_null(FLAGS)
            ),
        ),
    }


def _generate_downloads(rng: random.Random) -> list[dict]:
    """Generate CSV lines for one file per header, plus one file missing its header line."""
    rows = []
    for index, header in enumerate([*HEADERS, None]):
        delimiter = ";" if ";" in (header or "") else ","
        lines = [header]
        for _ in range(30):
            cnpj = make_id(rng.randrange(40))
            fields = [
                "",
                "x",
                f'"a{delimiter}""b"""',
                cnpj,
                f'"{punctuated(cnpj)}"',
                cnpj[1:],
            ]
            lines.append(delimiter.join(rng.choices(fields, k=rng.randrange(5))))
        lines += [header] * (index % 2)
        name, lists = f"lista {index}%.csv", ["MCTI", "INPI"]
        rows += [
            {
                "file_name": name,
                "line_no": line_no,
                "lista": rng.choice(lists),
                "line_text": line,
            }
            for line_no, line in enumerate(lines, start=1)
            if line is not None
        ]
    return rows
