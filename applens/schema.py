"""Names of the five applicant source tables, their columns and the measures.

Every source field arrives as text, exactly as a header CSV reader hands it
over. The 66 numeric-looking columns are the *measures*; the key, the one
category and the load timestamps are not.
"""

from __future__ import annotations

KEY = "HS_CPF"
CATEGORY = "ORIENTACAO_SEXUAL"
TARGET = "TARGET"

# Source tables in join order, each with its load-time column.
BASIC = "applicant_basic"
INCOME = "applicant_income"
EMPLOYMENT = "applicant_employment"
HOUSEHOLD = "applicant_household"
REGIONAL = "applicant_regional"
TABLES = (BASIC, INCOME, EMPLOYMENT, HOUSEHOLD, REGIONAL)

# How credits ended; delivered beside the source tables, not joined into applicant rows.
OUTCOMES = "applicant_outcome"

LOAD_TS = {
    BASIC: "LOAD_TS_BASIC",
    INCOME: "LOAD_TS_INCOME",
    EMPLOYMENT: "LOAD_TS_EMPLOYMENT",
    HOUSEHOLD: "LOAD_TS_HOUSEHOLD",
    REGIONAL: "LOAD_TS_REGIONAL",
}
LOAD_TS_COLUMNS = tuple(LOAD_TS[t] for t in TABLES)

# The measures of each table, in the column order of the delivered files.
TABLE_MEASURES = {
    BASIC: (
        "TEMPOCPF", "DISTCENTROCIDADE", "DISTZONARISCO", "QTDENDERECO",
        "QTDEMAIL", "QTDCELULAR", "CELULARPROCON", "QTDFONEFIXO",
        "TELFIXOPROCON", "TARGET",
    ),
    INCOME: (
        "ESTIMATIVARENDA", "QTDDECLARACAOISENTA", "QTDDECLARACAO10",
        "QTDDECLARACAOREST10", "QTDDECLARACAOPAGAR10",
        "RESTITUICAOAGENCIAALTARENDA", "BOLSAFAMILIA",
        "ANOSULTIMARESTITUICAO", "ANOSULTIMADECLARACAO",
        "ANOSULTIMADECLARACAOPAGAR",
    ),
    EMPLOYMENT: (
        "INDICEEMPREGO", "PORTEEMPREGADOR", "SOCIOEMPRESA",
        "FUNCIONARIOPUBLICO", "SEGMENTACAO", "SEGMENTACAOCOBRANCA",
        "SEGMENTACAOECOM", "SEGMENTACAOFIN", "SEGMENTACAOTELECOM",
    ),
    HOUSEHOLD: (
        "QTDPESSOASCASA", "MENORRENDACASA", "MAIORRENDACASA",
        "MEDIARENDACASA", "MAIORIDADECASA", "MENORIDADECASA",
        "MEDIAIDADECASA", "INDICMENORDEIDADE", "COBRANCABAIXOCASA",
        "COBRANCAMEDIOCASA", "COBRANCAALTACASA", "SEGMENTACAOFINBAIXACASA",
        "SEGMENTACAOFINMEDIACASA", "SEGMENTACAOALTACASA", "BOLSAFAMILIACASA",
        "FUNCIONARIOPUBLICOCASA",
    ),
    REGIONAL: (
        "IDADEMEDIACEP", "PERCENTMASCCEP", "PERCENTFEMCEP",
        "PERCENTANALFABETOCEP", "PERCENTPRIMARIOCEP",
        "PERCENTFUNDAMENTALCEP", "PERCENTMEDIOCEP", "PERCENTSUPERIORCEP",
        "PERCENTMESTRADOCEP", "PERCENTDOUTORADOCEP",
        "PERCENTBOLSAFAMILIACEP", "PERCENTFUNCIONARIOPUBLICOCEP",
        "MEDIARENDACEP", "PIBMUNICIPIO", "QTDUTILITARIOMUNICIPIO",
        "QTDAUTOMOVELMUNICIPIO", "QTDCAMINHAOMUNICIPIO",
        "QTDCAMINHONETEMUNICIPIO", "QTDMOTOMUNICIPIO",
        "PERCENTPOPZONAURBANA", "IDHMUNICIPIO",
    ),
}

# All 66 measures in table order; TARGET is one of them.
MEASURES = tuple(m for t in TABLES for m in TABLE_MEASURES[t])
MEASURE_TABLE = {m: t for t in TABLES for m in TABLE_MEASURES[t]}

# Text columns of each table that are neither key nor load time.
TABLE_TEXT_COLUMNS = {
    t: TABLE_MEASURES[t] + ((CATEGORY,) if t == BASIC else ()) for t in TABLES
}

# Column order of a typed applicant row (raw, clean and snapshot tables).
APPLICANT_COLUMNS = (KEY,) + MEASURES + (CATEGORY,) + LOAD_TS_COLUMNS

# Flag and segment-code columns whose value distribution is audited.
CODE_COLUMNS = (
    "CELULARPROCON", "TELFIXOPROCON", "TARGET", "RESTITUICAOAGENCIAALTARENDA",
    "BOLSAFAMILIA", "INDICEEMPREGO", "PORTEEMPREGADOR", "SOCIOEMPRESA",
    "FUNCIONARIOPUBLICO", "SEGMENTACAO", "SEGMENTACAOCOBRANCA",
    "SEGMENTACAOECOM", "SEGMENTACAOFIN", "SEGMENTACAOTELECOM",
    "INDICMENORDEIDADE", "BOLSAFAMILIACASA", "FUNCIONARIOPUBLICOCASA",
)

# Household columns that must be ordered least <= mean <= greatest.
HOUSEHOLD_INCOME_ORDER = ("MENORRENDACASA", "MEDIARENDACASA", "MAIORRENDACASA")
HOUSEHOLD_AGE_ORDER = ("MENORIDADECASA", "MEDIAIDADECASA", "MAIORIDADECASA")

# Postcode percentage groups that should each add up to 100.
GENDER_SHARES = ("PERCENTMASCCEP", "PERCENTFEMCEP")
EDUCATION_SHARES = (
    "PERCENTANALFABETOCEP", "PERCENTPRIMARIOCEP", "PERCENTFUNDAMENTALCEP",
    "PERCENTMEDIOCEP", "PERCENTSUPERIORCEP", "PERCENTMESTRADOCEP",
    "PERCENTDOUTORADOCEP",
)
