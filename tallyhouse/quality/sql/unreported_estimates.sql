WITH reports AS (
  SELECT clave_ent AS clave_entidad, ano AS anio,
         [n FOR n IN [enero, febrero, marzo, abril, mayo, junio, julio, agosto, septiembre, octubre,
                      noviembre, diciembre] IF n >= 0] AS counts
  FROM $latest_bronze
)
SELECT clave_entidad, anio, coalesce(sum(list_sum(counts)), 0)::BIGINT AS reported_total,
       sum(12 - len(counts))::BIGINT AS unreported_cells,
       12 * count(*) FILTER (counts = []) AS unestimated_cells,
       coalesce(sum((12 - len(counts)) * list_avg(counts)), 0) AS estimated_hidden,
       100 * estimated_hidden / nullif(estimated_hidden + reported_total, 0) AS hidden_pct
FROM reports GROUP BY clave_entidad, anio
