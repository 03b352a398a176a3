-- uses: registry
SELECT file_name, line_no, raw_uf, uf FROM rg_registry
