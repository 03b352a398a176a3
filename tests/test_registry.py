"""Registry line parsing and the three deduplication rules, on rows made up for the test."""

from __future__ import annotations

import csv
import io

from balancete.operators.dedup import dedup_by_registration, dedup_prefer_active, dedup_prefer_state
from balancete.sources.registry import parse_registries

HEADER = "Registro_Operadora;CNPJ;Razao_Social;Nome_Fantasia;Modalidade;A;B;C;D;E;UF;F"
ACTIVE = [
    HEADER,
    '100001;"11.222.333/0001-81";"ALFA SAÚDE";"ALFA";"Medicina de Grupo";;;;;;" sp ";x',
    "",
    '   ',
    '0100002;00123456000149;"A; ""B""";"B";"Odontologia";;;;;;RJ;x',
    HEADER,
    '100003;11444777000161;"  GAMA VIDA\t";G;"Cooperativa";;;;;;;x',
    '100004;;"SEM CNPJ";S;M;;;;;;SP;x',
    '100005;22333444000181;"   ";Z;Filantropia;;;;;;S.P.;x',
    "100006;33444555000190;SHORT",
]
CANCELLED = [
    HEADER + ";Data_Cancelamento;Motivo",
    '900003;11444777000161;"GAMA ANTIGA";G;"Cooperativa";;;;;;MG;x;2020-01-01;motivo',
    '100003;11444777000161;"GAMA VIDA";G;"Cooperativa";;;;;;;x;2020-01-01;motivo',
]


def registry_lines(spark):
    rows = [("operadoras_ativas.csv", i + 1, line) for i, line in enumerate(ACTIVE)]
    rows += [("operadoras_canceladas.csv", i + 1, line) for i, line in enumerate(CANCELLED)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parse_matches_python_csv(spark):
    got = {(r["file_name"], r["line_no"]): r for r in parse_registries(registry_lines(spark)).collect()}
    # brute force with the csv module
    for fname, lines in (("operadoras_ativas.csv", ACTIVE), ("operadoras_canceladas.csv", CANCELLED)):
        for i, line in enumerate(lines):
            key = (fname, i + 1)
            if not line.strip():
                assert key not in got
                continue
            f = next(csv.reader(io.StringIO(line), delimiter=";", quotechar='"'))
            if f[0].upper().startswith("REGISTRO") or (len(f) > 1 and f[1].upper().startswith("CNPJ")):
                assert key not in got
                continue
            cnpj = "".join(c for c in f[1] if c.isdigit()) if len(f) > 1 else ""
            if not cnpj:
                assert key not in got
                continue
            r = got[key]
            assert r["cnpj"] == cnpj
            assert r["registro_ans"] == (f[0].strip() or None)
            assert r["razao_social"] == (f[2].strip() or None if len(f) > 2 else None)
    assert got[("operadoras_ativas.csv", 5)]["razao_social"] == 'A; "B"'
    assert got[("operadoras_ativas.csv", 2)]["uf"] == "SP"
    assert got[("operadoras_ativas.csv", 9)]["uf"] == "SP" and got[("operadoras_ativas.csv", 9)]["razao_social"] is None
    assert got[("operadoras_ativas.csv", 10)]["uf"] is None
    assert got[("operadoras_canceladas.csv", 2)]["situacao"] == "CANCELADA"


def test_dedup_rules(spark):
    reg = parse_registries(registry_lines(spark))
    by_reg = {r["reg_key"]: r for r in dedup_by_registration(reg).collect()}
    assert by_reg["100002"]["registro_ans"] == "0100002"
    assert by_reg["100003"]["situacao"] == "ATIVA"
    state = {r["cnpj"]: r for r in dedup_prefer_state(reg).collect()}
    assert state["11444777000161"]["uf"] == "MG"  # the only row with a state wins
    active = {r["cnpj"]: r for r in dedup_prefer_active(reg).collect()}
    assert active["11444777000161"]["registro_ans"] == "100003" and active["11444777000161"]["uf"] is None
    assert "22333444000181" not in active  # no name
    assert len(active) == len(set(active))


def test_quotes_inside_unquoted_fields_lose_nothing(spark):
    # made up for the test: a size in inches within a name
    line = '1;11222333000181;CLINICA 5" LTDA;;MEDICINA;;;;;;"SP";x'
    df = spark.createDataFrame([("operadoras_ativas.csv", 2, line)], "file_name string, line_no bigint, line string")
    r = parse_registries(df).first()
    assert (r.razao_social, r.modalidade, r.uf) == ('CLINICA 5" LTDA', "MEDICINA", "SP")


def test_registry_file_with_a_hundred_columns(spark):
    from balancete.sources.registry_files import read_registry_files

    header = ";".join(["x"] * 90 + ["CNPJ", "Razao_Social"] + ["y"] * 8)
    lines = [(1, header), (2, ";" * 90 + "11222333000181;Nome;")]
    df = spark.createDataFrame([("cadastros/a.csv", *x) for x in lines], "path string, line_no bigint, line string")
    assert [(r.cnpj, r.razao_social) for r in read_registry_files(df).collect()] == [("11222333000181", "Nome")]


def test_a_line_is_split_once_for_all_its_fields(spark):
    lines = spark.createDataFrame([("operadoras_ativas.csv", 2, "1;2;NOME")], "file_name string, line_no long, line string")
    plan = parse_registries(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
