SELECT id, name, poc_mail_id,
       [trim(piece, ' ') FOR piece IN regexp_split_to_array(additional_poc_mail_ids, '[,;]')
        IF trim(piece, ' ') <> ''] AS additional_emails
FROM master_records
WHERE kind = 'vendor'
