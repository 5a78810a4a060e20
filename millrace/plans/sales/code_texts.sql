SELECT tabla, codigo, [t.texto FOR t IN textos IF t.spras = 'S'][1] AS texto
FROM masters
