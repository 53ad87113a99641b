SELECT generate_subscripts(names, 1)::TINYINT AS mes, unnest(names) AS mes_nombre
FROM (
  SELECT ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
          'octubre', 'noviembre', 'diciembre'] AS names
)
