"""Small ledger-line tables made up for tests, odd rows included."""

from __future__ import annotations

import datetime as dt

SCHEMA = (
    "archive string, member string, line_no bigint, header string, data string, reg_ans string, "
    "cd_conta_contabil string, descricao string, vl_saldo_inicial string, vl_saldo_final string, "
    "overflow string, landed_at timestamp"
)
H = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"
H_NO_DESC = "DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_INICIAL;VL_SALDO_FINAL"


def line(archive, member, no, reg, desc, amount, header=H, overflow=None, data="2025-01-01", day=1):
    return (archive, member, no, header, data, reg, "1", desc, "0", amount, overflow, dt.datetime(2025, 4, day))


def sample_lines():
    a = "amostra_1T2025.zip"
    return [
        line(a, "1T2025.csv", 2, "100001", "EVENTOS CONHECIDOS", "1.000,50"),
        line(a, "1T2025.csv", 3, " 000100001 ", "Sinistros a liquidar", "499,50"),
        line(a, "1T2025.csv", 3, " 000100001 ", "Sinistros a liquidar", "499,50"),  # a repeated line
        line(a, "1T2025.csv", 4, "100001", "RECEITA FINANCEIRA", "9.999,99"),
        line(a, "1T2025.csv", 5, "100002", "assistencial", "N/A"),
        line(a, "1T2025.csv", 6, "100003", "Assistência médica", "50,00"),  # accents differ: not an expense
        line(a, "1T2025.csv", 7, "", "EVENTOS", "10,00"),  # blank registration
        line(a, "1T2025.csv", 8, "100004", None, "10,00"),
        line(a, "1T2025.csv", 9, "100005", "EVENTOS", "-0,005"),
        line(a, "1T2025.csv", 10, "100005", "EVENTOS", "-0,005"),
        line(a, "bad_1T2025.csv", 2, "100001", "EVENTOS", "abc"),  # bad amount drops the member
        line(a, "bad_1T2025.csv", 3, "100002", "EVENTOS", "5,00"),
        line(a, "over_1T2025.csv", 2, "100002", "RECEITA", "1,00", overflow="x"),  # surplus drops the member
        line(a, "over_1T2025.csv", 3, "100002", "EVENTOS", "2,00"),
        line(a, "okbad_1T2025.csv", 2, "100002", "RECEITA", "abc"),  # bad amount on a non-expense line: kept
        line(a, "okbad_1T2025.csv", 3, "100002", "EVENTOS", "3,00"),
        line(a, "nodesc_1T2025.csv", 2, "100002", None, "3,00", header=H_NO_DESC),
        line(a, "leia-me.txt", 2, "100002", "EVENTOS", "3,00"),
        line(a, "1t2025.csv", 2, "100002", "EVENTOS", "3,00"),
        line(a, "x/5T2025.csv", 2, "100002", "EVENTOS", "7,00"),
    ]
