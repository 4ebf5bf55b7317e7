"""Categorical values of the Brazilian business registry, exactly as stored in the data."""

# Registration statuses.
ACTIVE = "Ativa"
CLOSED = "Baixada"
STATUSES = (ACTIVE, CLOSED, "Inapta", "Suspensa", "Nula")

# Tax regimes. Normal covers presumed and actual profit; public data does not distinguish them.
MEI = "MEI"
SIMPLES = "Simples Nacional"
NORMAL = "Normal (Presumido/Real)"
REGIMES = (MEI, SIMPLES, NORMAL)

# Size classes, smallest first.
LARGE = "Demais"
SIZES = ("Microempresa (ME)", "Empresa de Pequeno Porte (EPP)", LARGE)

# Sector R&D intensity levels.
HIGH = "Alta"
MEDIUM = "Media"

# Federal debt categories, and the collection statuses that leave a debtor in good standing.
DEBT_CATEGORIES = ("previdenciario", "nao_previdenciario", "fgts")
NON_BLOCKING_STATUSES = ("SUSPENSO", "GARANTIDO")

# Public lists, grouped by what membership indicates about an establishment.
BENEFICIARY_LIST = "MCTI"
PATENT_LIST = "INPI"
INNOVATION_LISTS = (PATENT_LIST, "FINEP", "BNDES", "EMBRAPII")
LISTS_MATCHED_BY_NAME = (PATENT_LIST, "EMBRAPII")
SANCTION_LISTS = ("CEIS", "CNEP")
REGISTER_LISTS = ("COMEX", "ANVISA", "PAT", "ENERGIA", *SANCTION_LISTS)

# Registry marker columns and their display labels.
MARKER_LABELS = {
    "flag_pgfn": "Divida Ativa Uniao (PGFN)",
    "flag_ceis": "CEIS (inidoneas)",
    "flag_cnep": "CNEP (anticorrupcao)",
    "flag_energia": "Setor eletrico",
    "flag_anvisa": "ANVISA (AFE)",
    "flag_comex": "Comercio exterior (RADAR)",
    "flag_pat": "Beneficiaria PAT",
}

# Annual revenue in R$ above which taxation on actual profit is mandatory.
REVENUE_LIMIT = 78_000_000

# Minimum share capital in R$ for an establishment to be considered large.
HIGH_CAPITAL = 1_000_000
