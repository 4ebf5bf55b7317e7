"""Declared schemas of the input tables. Codes are strings to preserve leading zeros."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_TIMESTAMP = TimestampType()
_MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "establishments": _build_schema(
        cnpj=_STRING,
        razao_social=_STRING,
        cnae_principal=_STRING,
        regime_tributario=_STRING,
        situacao=_STRING,
        porte=_STRING,
        capital_social=_MONEY,
        natureza=_STRING,
        municipio_nome=_STRING,
        data_abertura=_DATE,
        data_situacao=_DATE,
        matriz_filial=_STRING,
        qtd_socios=_INT,
        telefone=_STRING,
        email=_STRING,
        flag_pgfn=_BOOLEAN,
        divida=_MONEY,
        previdenciario=_MONEY,
        nao_previdenciario=_MONEY,
        fgts=_MONEY,
        qtd_inscricoes_uniao=_LONG,
        flag_comex=_BOOLEAN,
        flag_anvisa=_BOOLEAN,
        flag_pat=_BOOLEAN,
        flag_energia=_BOOLEAN,
        flag_ceis=_BOOLEAN,
        flag_cnep=_BOOLEAN,
    ),
    "filings": _build_schema(
        filing_id=_LONG,
        cnpj=_STRING,
        filed_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
        razao_social=_STRING,
        cnae_principal=_STRING,
        situacao=_STRING,
        porte=_STRING,
        opcao_mei=_BOOLEAN,
        opcao_simples=_BOOLEAN,
        capital_texto=_STRING,
        abertura_texto=_STRING,
        natureza_codigo=_STRING,
        municipio_codigo=_STRING,
        matriz_filial=_STRING,
        telefone=_STRING,
        email=_STRING,
    ),
    "debt_entries": _build_schema(
        inscricao_id=_LONG,
        cnpj=_STRING,
        categoria=_STRING,
        situacao_debito=_STRING,
        valor=_MONEY,
        data_inscricao=_DATE,
        published_at=_TIMESTAMP,
    ),
    "list_entries": _build_schema(
        lista=_STRING, cnpj=_STRING, nome=_STRING, ano=_INT, published_at=_TIMESTAMP
    ),
    "list_lines": _build_schema(
        file_name=_STRING, line_no=_LONG, lista=_STRING, line_text=_STRING
    ),
    "revenues": _build_schema(
        cnpj=_STRING, ano=_INT, fonte=_STRING, receita_anual=_MONEY, empregados=_INT
    ),
    "partners": _build_schema(
        cnpj_raiz=_STRING, tipo_socio=_STRING, socio_id=_STRING, data_entrada=_DATE
    ),
    "sector_rules": _build_schema(
        nivel=_STRING,
        tipo=_STRING,
        codigo=_STRING,
        descricao=_STRING,
        base_metodologica=_STRING,
    ),
    "activities": _build_schema(codigo=_STRING, descricao=_STRING, secao=_STRING),
    "municipalities": _build_schema(codigo=_STRING, nome=_STRING),
    "legal_forms": _build_schema(codigo=_STRING, nome=_STRING),
    "saved_searches": _build_schema(
        search_id=_LONG,
        nome=_STRING,
        cnpj_trecho=_STRING,
        cnae_prefixo=_STRING,
        secao=_STRING,
        natureza=_STRING,
        matriz_filial=_STRING,
        regime_tributario=_STRING,
        situacao=_STRING,
        porte=_STRING,
        municipio_nome=_STRING,
        socios_min=_INT,
        socios_max=_INT,
        capital_min=_MONEY,
        ano_min=_INT,
        divida_min=_MONEY,
        divida_max=_MONEY,
        tem_email=_BOOLEAN,
        tem_telefone=_BOOLEAN,
        flag_pgfn=_BOOLEAN,
        flag_comex=_BOOLEAN,
        flag_anvisa=_BOOLEAN,
        flag_pat=_BOOLEAN,
        flag_energia=_BOOLEAN,
        flag_ceis=_BOOLEAN,
        flag_cnep=_BOOLEAN,
        ordem_coluna=_STRING,
        ordem_desc=_BOOLEAN,
        pagina=_INT,
    ),
}
