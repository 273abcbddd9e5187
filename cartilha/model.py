"""Shared data lake definitions: column names, labels and the two feeds."""

from dataclasses import dataclass

CODE = "co_municipio"
NAME = "no_municipio"
STATE = "uf"
YEAR = "ano"
RATE = "taxa_alfabetizacao"
TARGET = "meta_alfabetizacao"
GAP = "diferenca_meta"
MET = "atingiu_meta"
PUPILS = "alunos_avaliados"
REMARK = "observacao"
PROCESSED_AT = "processado_em"
REGION = "regiao"

KEY = (CODE, YEAR)
SILVER_COLUMNS = (CODE, NAME, STATE, YEAR, RATE, TARGET, GAP, MET)

# A feed line is identified by its source file and its 1-based position in that file.
SRC_FILE = "src_file"
SRC_POS = "src_pos"
SENT_AT = "sent_at"
LINE = (SRC_FILE, SRC_POS)

# Socioeconomic features of a municipality.
POPULATION = "populacao"
DEVELOPMENT = "idh"
INFRASTRUCTURE = "infraestrutura_escolar"
SPENDING = "investimento_aluno"
FEATURES = (DEVELOPMENT, INFRASTRUCTURE, SPENDING)

NOT_REPORTED = "NAO_INFORMADO"


@dataclass(frozen=True)
class Feed:
    """A data source that reports a yearly measure per municipality.

    `name` routes files to the feed, `measure` is the column it reports, and `suffix`
    disambiguates columns that appear in both feeds.
    """

    name: str
    measure: str
    suffix: str

    @property
    def known_columns(self) -> tuple[str, ...]:
        return (CODE, NAME, STATE, YEAR, self.measure)


INDICATORS = Feed("indicador_alfabetizacao", RATE, "_indicador")
TARGETS = Feed("metas_compromisso", TARGET, "_meta")

# In routing order: a path that matches both feeds is assigned to the first.
FEEDS = (INDICATORS, TARGETS)
