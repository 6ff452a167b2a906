"""SQL text fragments for DuckDB statements that restate the analyses.

DuckDB divides decimals as doubles, so the exact rounded ratio is written on
128-bit integers: ``floor((2 * 10**p * |n| + |d|) / (2 * |d|))`` with the sign
applied afterwards, then scaled to a double.
"""

from __future__ import annotations


def duck_units(n: str, d: str, places: int = 2) -> str:
    """Rounded ``n / d`` in units of ``10**-places`` as HUGEINT; NULL when d = 0."""
    nn = f"CAST(({n}) AS HUGEINT)"
    dd = f"CAST(({d}) AS HUGEINT)"
    return (
        f"(CASE WHEN {dd} = 0 THEN NULL ELSE "
        f"(CASE WHEN ({nn} < 0) <> ({dd} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * {10**places} * abs({nn}) + abs({dd})) // (2 * abs({dd}))) END)"
    )


def duck_ratio(n: str, d: str, places: int = 2) -> str:
    """Exact ``n / d`` rounded half away from zero, as a DOUBLE."""
    return f"(CAST({duck_units(n, d, places)} AS DOUBLE) / {10**places})"


def duck_percent(n: str, d: str) -> str:
    return duck_ratio(f"100 * CAST(({n}) AS HUGEINT)", d)


def duck_round_double(x: str) -> str:
    """Round a double half away from zero after fixing it to nine decimals."""
    return f"CAST(round(CAST(({x}) AS DECIMAL(38,9)), 2) AS DOUBLE)"


MEASURE_NAMES = [
    "ocupacao_suspeito_cli", "ocupacao_suspeito_uti", "ocupacao_confirmado_cli", "ocupacao_confirmado_uti",
    "ocupacao_covid_cli", "ocupacao_covid_uti", "ocupacao_hospitalar_cli", "ocupacao_hospitalar_uti",
    "saida_suspeita_obitos", "saida_suspeita_altas", "saida_confirmada_obitos", "saida_confirmada_altas",
]

_FILLED = ",\n        ".join(f"COALESCE(w.{m}, 0) AS {m}" for m in MEASURE_NAMES)

# The clean table, written the direct way: inner join with status rows, rank
# per facility and update day, keep rank 1, then join the location rows.
CLEAN_CTE = f"""
ranked AS (
    SELECT r.*,
        ROW_NUMBER() OVER (
            PARTITION BY r.id_hospital, CAST(r.atualizado_em AS DATE)
            ORDER BY r.atualizado_em DESC NULLS FIRST, r._id DESC
        ) AS rn
    FROM registro_ocupacao r
    JOIN status_envio s ON r.id_status = s.id_status
    WHERE s.excluido = FALSE
),
clean AS (
    SELECT
        w.id_hospital,
        CAST(w.data_notificacao AS DATE) AS data_notificacao,
        CAST(w.criado_em AS DATE) AS criado_em,
        CAST(w.atualizado_em AS DATE) AS atualizado_em,
        l.estado,
        l.municipio,
        {_FILLED}
    FROM ranked w
    JOIN localidade l ON w.id_local = l.id_local
    WHERE w.rn = 1
)"""
