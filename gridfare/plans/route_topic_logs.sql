-- Lines of files claimed by a source route (file name starts with the stem and '-'), unchanged.
SELECT r.topic, l.file_name, l.line_no, l.line AS value
FROM log_lines l JOIN topic_routes r
  ON r.role = 'source' AND starts_with(l.file_name, r.file_stem || '-')
